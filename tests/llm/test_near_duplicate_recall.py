"""Near duplicates against the alignment of all pairs, on made-up texts."""

from __future__ import annotations

import random
from itertools import combinations, product

import numpy as np

from quakelake.llm import near_duplicates as near


def edited(words: list[str], edits: int, pick: random.Random) -> list[str]:
    words = list(words)
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return words


def test_classes_cover_all_similar_pairs(spark):
    """Groups of versions that drift apart, beside unlike texts with a passage in common."""
    pick = random.Random(11)
    words = [f"w{i}" for i in range(3000)]
    passage = pick.choices(words, k=30)
    texts = [None, "", "one two"]
    for size in (2, 2, 3, 5, 30, 60):
        version = pick.choices(words, k=pick.choice([60, 150, 400]))
        for _ in range(size):
            texts.append(" ".join(version))
            version = edited(version, 1, pick)
    texts += [" ".join(pick.choices(words, k=20) + passage + pick.choices(words, k=20)) for _ in range(60)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    class_of = {r.doc_id: r.class_id for r in near.near_duplicate_classes(documents).collect()}
    assert set(class_of) == set(range(len(texts)))
    found = {r.doc_id: near.shingles(np.frombuffer(r.words, "<u4")) for r in near.sketched(documents).collect()}
    alike = [(a, b) for a, b in combinations(found, 2) if len(found[a]) and len(found[b]) and near.aligned_similarity(found[a], found[b]) >= 0.8]
    together = sum(class_of[a] == class_of[b] for a, b in alike)
    assert len(alike) > 100 and together >= 0.98 * len(alike)
    # No class holds texts that no chain of similar ones joins.
    smallest = {i: i for i in found}
    for _ in found:
        for a, b in alike + [(0, 1)]:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    assert all(smallest[i] == smallest[c] for i, c in class_of.items())


def test_similar_texts_in_a_crowd_are_found(spark, monkeypatch):
    """Texts made of the same few phrases share every sketch with many unlike ones.  Those that
    have a near copy are joined with it, even if chance never lets the two meet in a bucket."""
    monkeypatch.setattr(near, "_next_pairs", lambda buckets, *_: buckets.selectExpr("id AS a", "id AS b").where("false"))
    texts = []
    for chosen in product("xyz", repeat=6):
        words = [f"form{i}" for i in range(34)]
        words[4:30:5] = [f"{variant}{i}" for i, variant in enumerate(chosen)]
        texts.append(words)
    copies = {len(texts) + i: 30 * i for i in range(20)}
    texts += [texts[original][:-1] + [f"new{original}"] for original in copies.values()]
    documents = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    class_of = {r.doc_id: r.class_id for r in near.near_duplicate_classes(documents).collect()}
    assert class_of == {i: copies.get(i, i) for i in range(len(texts))}


def test_large_groups_meet_only_texts_they_can_be_linked_with(spark):
    """Versions of one page: a large class of near copies, and others that changed too much."""
    page = [f"w{i}" for i in range(150)]
    copies = [[*page[:at], f"copy{at}", *page[at + 1 :]] for at in range(10, 130)]
    others = [[f"other{i}" if at % 30 == i else word for at, word in enumerate(page)] for i in range(5, 25)]
    rows = [(i, 0 if i < len(copies) else i, 146.0, " ".join(words)) for i, words in enumerate(copies + others)]
    words = near.sketched(spark.createDataFrame([(r[0], r[3]) for r in rows], "doc_id long, text string"))
    texts = spark.createDataFrame([r[:3] for r in rows], "id long, class long, length double")
    texts = texts.join(words.selectExpr("doc_id AS id", "words"), "id")
    rare = near.staged(near._rare_shingles(texts, 0.8), "rare-shingles")
    assert rare.where("class > 0").count() > 0
    assert near._groups_that_meet(rare, 0.8).count() == 0
    # Less similar texts count as linked here, so the same ones meet.
    rare = near.staged(near._rare_shingles(texts, 0.6), "rare-shingles")
    assert near._groups_that_meet(rare, 0.6).select("class_a", "class_b").distinct().count() > len(others)
