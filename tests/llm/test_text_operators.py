"""Corpus operators on small tables against direct computations.  All texts are
made up for the tests; each table has null, empty, blank, repeated and long rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quakelake.llm import (
    components,
    language_id,
    line_dedup,
    mixing,
    near_duplicates,
    ngram_model,
    packing,
    quality_rules,
    repeated_passages,
)

DDL = "doc_id long, text string, lang string, source string, target string"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("aeioulmnrst", k=pick.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 300)
    edited = base.replace(base.split()[150], "changed", 1)
    rows = [None, "", " \n\t ", base, base, edited, prose(2, 80), prose(2, 80) + " " + base[200:900], "x" * 900, prose(3, 40_000)]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def documents(spark, texts):
    sources = [None, "b", "a", "b"]
    rows = [(i, t, "en", sources[i % 4], "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, DDL)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DDL)


def test_packing_is_gapless_and_keeps_every_token(documents, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    pieces = packing.packed(packing.token_pieces(documents, path), 1024).toPandas()
    for doc_id, rows in pieces.sort_values("piece").groupby("doc_id"):
        ids = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [packing.END_ID]
        assert np.frombuffer(b"".join(rows["ids"]), "<u4").tolist() == ids
        assert (rows["length"].iloc[1:] == 1024).all()
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *np.cumsum(rows["length"])[:-1]]
        assert rows["length"].sum() <= 1024
    assert packing.packed(packing.token_pieces(empty, path)).count() == 0


def test_encoder_gives_the_ids_of_the_vocabulary_file():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    tokenizer, encoder = Tokenizer.from_file(path), packing.byte_bpe(path)
    for text in ("one <|endoftext|> two", "<|endoftext|>", "it's  IT'S\r\n\t x", "\u0663 \u00e9\u0301 \u200b \u0085", "a\0b"):
        assert encoder.encode(text, allowed_special="all") == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_plan_is_close_to_the_bound():
    pick = random.Random(5)
    counts = Counter(min(1024, int(pick.lognormvariate(5.5, 1)) + 1) for _ in range(20_000))
    plan = packing.packing_plan(dict(counts), 1024)
    used = max(plan["sequence"]) + 1
    assert used <= 1.02 * -(-sum(k * n for k, n in counts.items()) // 1024)


def test_fullest_combination_matches_brute_force():
    from itertools import product

    counts = {3: 2, 5: 1, 7: 3}
    sums = {3 * a + 5 * b + 7 * c for a, b, c in product(range(3), range(2), range(4))}
    for space in range(30):
        found = packing.fullest(counts, space)
        assert all(n <= counts[x] for x, n in found)
        assert sum(x * n for x, n in found) == max(s for s in sums if s <= space)


def repeated_bytes(texts: dict[int, str | None]) -> dict[int, np.ndarray]:
    """Marks every byte of a 100-byte string that also starts earlier."""
    seen, marks = set(), {}
    for doc_id, text in texts.items():
        data = (text or "").encode()
        marks[doc_id] = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                marks[doc_id][i : i + 100] = True
            seen.add(data[i : i + 100])
    return marks


def test_repeated_passages_match_brute_force(documents, texts, empty):
    got = {r.doc_id: r for r in repeated_passages.without_repeats(documents).collect()}
    for doc_id, removed in repeated_bytes(texts).items():
        data = np.frombuffer((texts[doc_id] or "").encode(), np.uint8)
        assert got[doc_id].kept == data[~removed].tobytes()
        assert sum(r.end - r.start for r in got[doc_id].removed) == removed.sum()
    assert repeated_passages.without_repeats(empty).count() == 0


@pytest.mark.parametrize("crowded", [3, 1000])
def test_a_passage_quoted_everywhere_is_found_in_either_way(spark, crowded):
    quoted = prose(61, 40)
    texts = {i: f"{prose(100 + i, 30)} {quoted[i % 5 :]} {prose(200 + i % 7, 30)}" for i in range(40)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = {i: np.zeros(len(t), bool) for i, t in texts.items()}
    for r in repeated_passages.repeated_spans(rows, crowded=crowded).collect():
        found[r.doc_id][r.start : r.end] = True
    expected = repeated_bytes(texts)
    assert all(np.array_equal(found[i], expected[i]) for i in texts)


def test_near_duplicates(documents, empty):
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(documents).collect()}
    assert classes == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 3, 6: 6, 7: 7, 8: 8, 9: 9}
    kept = near_duplicates.without_near_duplicates(documents)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == {0, 3, 6, 7, 8, 9}
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_rows_landed_twice_are_kept_once(documents):
    kept = near_duplicates.without_near_duplicates(documents.unionByName(documents))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 6, 7, 8, 9]


def test_versions_joined_only_by_texts_between_them_are_one_class(spark):
    # A made-up page: each copy has one changed word of its own, and the second version differs from the first
    # in 16 places.  The last two texts stand between the versions: similar to one of them and to each other.
    page = prose(41, 400).split()

    def version(edits: int, own: int | None = None) -> str:
        words = [f"new{i}" if i % 24 == 5 and i // 24 < edits else w for i, w in enumerate(page)]
        if own is not None:
            words[15 + 24 * (own % 16)] = f"own{own}"
        return " ".join(words)

    pages = [version(edits, own) for edits in (0, 16) for own in range(150)] + [version(4), version(12)]
    documents = spark.createDataFrame([(i, text, "en", "a", "x") for i, text in enumerate(pages)], DDL)
    classes = near_duplicates.near_duplicate_classes(documents).collect()
    assert len(classes) == 302 and {r.class_id for r in classes} == {0}


def test_aligned_similarity_needs_the_same_order():
    words = np.arange(200, dtype=np.uint32)
    a, b = near_duplicates.shingles(words), near_duplicates.shingles(np.roll(words, 100))
    assert near_duplicates.aligned_similarity(a, a) == 1.0
    assert near_duplicates.aligned_similarity(a, b) == 0.0


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 120)] + [(200, 200)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 1 for i in range(1, 31)} | {i: 100 for i in range(100, 120)}


def test_boilerplate_lines(spark, empty):
    rows = [(i, f"own line {i}\n Share this page \n\nown end {i}", None, f"s{i % 12}", "x") for i in range(40)]
    rows += [(50 + i, f"rare line\nown {i}", None, f"s{i}", "x") for i in range(9)] + [(90, None, None, None, "x")]
    documents = spark.createDataFrame(rows, DDL)
    out = {r.doc_id: r for r in line_dedup.without_boilerplate(documents, 10, removed="gone").collect()}
    assert out[0].text == rows[0][1] and out[0].gone == 0
    assert all(out[i].text == f"own line {i}\n\nown end {i}" and out[i].gone == 1 for i in range(1, 40))
    assert all(out[50 + i].gone == 0 for i in range(9)) and out[90].text is None
    assert line_dedup.without_boilerplate(empty).count() == 0


def test_quality_counts_match_brute_force(documents, texts, empty):
    rows = {r.doc_id: r for r in quality_rules.measured(documents).collect()}
    for doc_id, text in texts.items():
        words = (text or "").split()
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        assert (rows[doc_id].n_words, rows[doc_id].n_repeat_words) == (len(words), len(covered))
    assert quality_rules.judged(quality_rules.measured(empty), F.lit(True)).count() == 0


def test_quality_rules_keep_the_usual_and_drop_the_odd(spark):
    rows = [(i, prose(i, 200), "en", "a", "x") for i in range(120)]
    rows += [(500, " ".join(w + "###" for w in prose(7, 200).split()), "en", "a", "x"), (501, None, None, None, "x")]
    kept = {r.doc_id: r.kept for r in quality_rules.judged(quality_rules.measured(spark.createDataFrame(rows, DDL)), F.col("n_words") > 0).collect()}
    assert all(kept[i] for i in range(120)) and not kept[500] and not kept[501]


def test_a_source_full_of_junk_does_not_set_its_own_standard(spark):
    # Made-up texts: source b is a third junk, source c nothing else.
    clean = [(i, prose(i, 100), "en", "a" if i < 160 else "b", "x") for i in range(240)]
    junk = [(500 + i, " ".join(w + "###" for w in prose(i, 100).split()), "en", "b" if i < 40 else "c", "x") for i in range(140)]
    measures = quality_rules.measured(spark.createDataFrame(clean + junk, DDL))
    kept = {r.doc_id for r in quality_rules.judged(measures, F.col("n_words") > 0).where("kept").collect()}
    assert kept == set(range(240))


def test_mix_reaches_its_targets(spark, empty):
    pick = random.Random(1)
    rows = [(i, prose(i, pick.randint(1, 60)), None, pick.choice(["a", "a", "a", "b", "c", None]), "x") for i in range(3000)]
    rows.append((5000, None, None, "a", "x"))
    documents = spark.createDataFrame(rows, DDL)
    taken = mixing.with_copies(documents, mixing.word_count(F.col("text"))).toPandas()
    total = taken["mix_size"].sum()
    assert taken["mix_copies"].between(0, 3).all() and len(taken) == 3001
    for _, group in taken.groupby(taken["source"].fillna("-")):
        target = group["mix_target"].iloc[0]
        assert target <= 3 * group["mix_size"].sum() + 1e-6
        assert abs((group["mix_size"] * group["mix_copies"]).sum() - target) < 0.02 * target + 60
    assert abs(taken.drop_duplicates("source")["mix_target"].sum() - total) < 1e-3
    assert mixing.mixed(empty).count() == 0


def test_targets_stop_at_their_caps(spark):
    sources = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 100), (None, 500)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    # b and c stop at three times their size; a and null share the rest evenly.
    assert got == {"b": 30.0, "c": 300.0, "a": 640.0, None: 640.0}


def test_languages_by_profile(spark, empty):
    tongues = {"aa": "abcdef", "bb": "uvwxyz"}
    rows = []
    for i in range(60):
        lang, letters = list(tongues.items())[i % 2]
        pick = random.Random(i)
        rows.append((i, " ".join("".join(pick.choices(letters, k=5)) for _ in range(40)), lang, "s", "x"))
    documents = spark.createDataFrame(rows + [(90, None, "aa", "s", "x"), (91, "123 !?", None, "s", "x")], DDL)
    profiles = language_id.learn_profiles(documents.where("doc_id < 40 or doc_id = 90"))
    guess = documents.select("doc_id", "lang", language_id.predicted_language(F.col("text"), profiles).alias("g")).collect()
    assert all(r.g.lang == r.lang and 0 < r.g.score <= 1 for r in guess if r.doc_id < 60)
    assert all(tuple(r.g) == ("und", 0.0) for r in guess if r.doc_id >= 90)
    kept = language_id.identified(documents, profiles)
    assert kept.columns == documents.columns and kept.count() == 60
    assert language_id.learn_profiles(empty).languages == []


def test_bigram_scores_match_the_formula(spark, documents, empty):
    pick = random.Random(4)
    texts = {i: " ".join(pick.choices("abcdefghij", range(10, 0, -1), k=pick.randint(0, 9))) for i in range(300)}
    table = spark.createDataFrame([(i, t, None, None, "") for i, t in texts.items()], DDL)
    model = ngram_model.learn(table.where("doc_id < 200"))
    words = {i: [*t.split(), "END"] for i, t in texts.items()}
    single = Counter(w for i in range(200) for w in words[i])
    pairs = Counter(p for i in range(200) for p in zip(["BEGIN", *words[i]], words[i], strict=False))
    follows = Counter(w for _, w in pairs)

    def taken(counts):
        n = Counter(counts.values())
        return ngram_model.discounts(n[1], n[2], n[3], n[4])

    off, off_single = taken(pairs), taken(follows)
    rest = sum(off_single[min(n, 3)] for n in follows.values()) / len(pairs)

    def chance(before, word):
        share = max(follows[word] - off_single[min(follows[word], 3)], 0) / len(pairs) + rest / (len(single) + 1)
        after = {p: n for p, n in pairs.items() if p[0] == before}
        own = pairs[before, word] - off[min(pairs[before, word], 3)]
        return (own + sum(off[min(n, 3)] for n in after.values()) * share) / sum(after.values())

    assert abs(sum(chance("a", w) for w in [*single, "unseen"]) - 1) < 1e-9
    for row in ngram_model.scored(table.where("doc_id >= 190"), model).collect():
        found = words[row.doc_id]
        expected = sum(np.log10(chance(v, w)) for v, w in zip(["BEGIN", *found], found, strict=False))
        assert row.n_tokens == len(found) and abs(row.score - expected) < 1e-6
    assert {r.n_tokens for r in ngram_model.scored(documents.where("doc_id < 3"), model).collect()} == {1}
    assert ngram_model.scored(empty, ngram_model.learn(empty)).count() == 0


def test_counts_beyond_four_bytes_are_kept(scratch):
    keys = np.array([5, 1 << 40], np.uint64)
    for name, counts in (("small", [7, 9]), ("large", [7, 5_000_000_000])):
        ngram_model._save_counts(f"{scratch}/{name}-0", keys, np.array(counts))
        model = ngram_model.BigramModel(scratch, 1, 0, 0, np.zeros(4), np.zeros(4), 0, 1.0)
        found = ngram_model._Lookup(model, name, "<u4")(np.array([5, 6, 1 << 40], np.uint64))
        assert found[:, 0].tolist() == [counts[0], 0, counts[1]]


def test_digest_of_kept_bytes_is_stable(documents):
    once, again = (
        {r.doc_id: hashlib.sha256(r.kept).hexdigest() for r in repeated_passages.without_repeats(documents.repartition(n)).collect()}
        for n in (1, 5)
    )
    assert once == again


def test_ordinary_short_lines_are_no_boilerplate(spark):
    """"And." stands on many sites by chance; "All rights reserved." does not.  A column is
    named like one the operator adds."""
    pick = random.Random(8)
    words = ["and"] * 6 + [f"word{i}" for i in range(60)]
    rows = []
    for i in range(400):
        lines = [" ".join(pick.choices(words, k=12)) for _ in range(4)] + [f"{pick.choice(words).capitalize()}."]
        rows.append((i, "\n".join([*lines, "All rights reserved."] if i % 3 else lines), "en", f"site{i % 20}", "x"))
    documents = spark.createDataFrame(rows, DDL).withColumnRenamed("target", "drop_lines")
    out = {r.doc_id: r for r in line_dedup.without_boilerplate(documents).collect()}
    kept = {i: [x for x in row[1].split("\n") if i == 1 or x != "All rights reserved."] for i, row in enumerate(rows)}
    assert {i: r.text.split("\n") for i, r in out.items()} == kept and out[0].drop_lines == "x"


def test_texts_stay_where_no_language_is_known(spark):
    documents = spark.createDataFrame([(0, "some words", None, "s", "x"), (1, "12 !", None, "s", "x"), (2, None, None, "s", "x")], DDL)
    kept = language_id.identified(documents, language_id.learn_profiles(documents)).collect()
    assert [(r.doc_id, r.lang) for r in kept] == [(0, None)]


def test_thresholds_follow_the_habits_of_a_source(spark):
    """Made-up texts: source b uses symbols and repeats lines, source a does neither."""

    def text(seed: int, symbols: int, repeats: int) -> str:
        words = prose(seed, 100).split()
        words[:symbols] = [w + "&" for w in words[:symbols]]
        lines = [" ".join(words[i : i + 5]) for i in range(0, 100, 5)]
        return "\n".join(lines + lines[:repeats])

    plain = [(i, text(i, 0, 0), "en", "a", "x") for i in range(700)]
    rich = [(1000 + i, text(i, 12 + i % 12, 9 + i % 6), "en", "b", "x") for i in range(300)]
    odd = [(2000, text(5, 20, 0), "en", "a", "x"), (2001, text(5, 20, 9), "en", "b", "x"), (2002, text(5, 95, 9), "en", "b", "x")]
    measures = quality_rules.measured(spark.createDataFrame(plain + rich + odd, DDL))
    kept = {r.doc_id: r.kept for r in quality_rules.judged(measures, F.col("n_words") > 0).collect()}
    assert all(kept[r[0]] for r in plain + rich)
    assert (kept[2000], kept[2001], kept[2002]) == (False, True, False)
