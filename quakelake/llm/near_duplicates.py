"""Near-duplicate documents by Order MinHash and banded alignment.

A text is the sequence of its five-word shingles, each labelled with its
occurrence number so that repetitions count.  A sketch samples the shingles that
one hash function ranks lowest and keeps them in text order; two texts share a
sketch only where the same shingles survive in the same order, which follows
edit similarity rather than mere overlap.  Texts that share any sketch are
candidates, and an alignment of their shingles decides.  Where many unlike texts
share sketches, the similar ones among them are found by their rarest shingles.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quakelake.llm.components import connected_components
from quakelake.llm.staging import staged
from quakelake.llm.textblocks import blocks, lower_ascii, mixed, span_hashes, word_spans

SIMILARITY = 0.8
SHINGLE_WORDS = 5

#: (sketches, shingles per sketch, fewest and most shingles of a text that gets them).  Two texts
#: at the similarity bound share a sketch of 8 shingles with a chance of 0.17 and one of 3 with 0.4
#: or more, so they miss all their sketches with a chance below 0.001.  The ranges overlap, as two
#: similar texts may differ in length by a quarter.
PLANS = ((40, 8, 32, 1 << 62), (16, 3, 1, 48))

#: Sketches that two texts must share to be compared.  At the similarity bound they share 6
#: or more on average, and fewer than this with a chance below 0.01; unlike texts that
#: have a passage in common mostly share one.
SHARED_SKETCHES = 2

#: With how many others of its bucket a class is compared in each round.
_NEIGHBOURS = 3

_MATRIX = 1 << 21
_PLACES = mixed(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)
_IGNORED = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\"'()"])


def shingles(words: np.ndarray) -> np.ndarray:
    """A hash of every five-word window and its occurrence number, in text
    order; a shorter text is one shingle, a text without words has none."""
    n = len(words)
    if not n:
        return np.zeros(0, np.uint64)
    wide = words.astype(np.uint64)
    span = min(n, SHINGLE_WORDS)
    found = np.zeros(n - span + 1, np.uint64)
    for i in range(span):
        found += wide[i : n - span + 1 + i] * _PLACES[i]
    found = mixed(found)
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    if len(first) < len(found):
        occurrence = np.arange(len(found)) - np.repeat(first, np.diff(np.append(first, len(found))))
        found[order] = mixed(ranked + occurrence.astype(np.uint64))
    return found


def sketches(found: np.ndarray) -> np.ndarray:
    """The Order MinHash sketches of a text's shingles."""
    n, out = len(found), []
    for plan, (count, size, fewest, most) in enumerate(PLANS):
        if not fewest <= n <= most:
            continue
        size = min(size, n)
        seeds = mixed(np.arange(count, dtype=np.uint64) + np.uint64(1000 * (plan + 1)))
        step = max(1, _MATRIX // n)
        for i in range(0, count, step):
            seed = seeds[i : i + step, None]
            rank = (found ^ seed) * (seed | np.uint64(1))
            lowest = np.sort(np.argpartition(rank, size - 1, axis=1)[:, :size], axis=1)
            out.append(mixed((found[lowest] * _PLACES[:size]).sum(axis=1) + seed[:, 0]))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles that two texts share in the same order, over all their shingles.

    Only shingles near the diagonal can align: texts as similar as ``least``
    shift by at most the length they may differ.  Returns 0 once the texts
    can't reach ``least``.
    """
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= (1 - least) / least * max(len(a), len(b)) + 1
    at_a, at_b = at_a[near], at_b[near]
    needed = least * (len(a) + len(b)) / (1 + least)
    if len(at_a) < needed - 1e-9:
        return 0.0
    path = at_b[np.argsort(at_a)]
    common = len(path)
    if np.any(path[1:] < path[:-1]):  # keep the longest run in the same order
        tails: list[int] = []
        for x in path.tolist():
            at = bisect_left(tails, x)
            tails[at : at + 1] = [x]
        common = len(tails)
    return common / (len(a) + len(b) - common)


def sketched(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, ``digest`` of its words, the ``words`` as 32-bit
    hashes, and its ``sketches``.  Letter case (A-Z) and punctuation at the end
    of a word don't count."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                starts, ends, first = word_spans(block)
                # Ignored characters at a word's end are cut off, but never the whole word.
                for _ in range(3):
                    cut = _IGNORED[block.data[ends - 1]] & (ends - starts > 1) if len(ends) else ends > 0
                    ends = ends - cut
                hashes = span_hashes(lower_ascii(block.data), starts, ends) >> np.uint64(32)
                words = hashes.astype("<u4")
                texts = [words[a:b] for a, b in zip(first, first[1:], strict=False)]
                keys = [sketches(shingles(x)).astype(np.int64) for x in texts]
                yield pa.record_batch(
                    [
                        batch.column(0).slice(block.first, len(texts)),
                        pa.array([hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in texts], pa.binary()),
                        pa.array([x.tobytes() for x in texts], pa.binary()),
                        pa.array(keys, pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "digest", "words", "sketches"],
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, digest binary, words binary, sketches array<long>"
    return documents.select("doc_id", "text").mapInArrow(sketch, schema)


def compared(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Adds ``similarity`` to ``pairs`` (a, b): that of their ``texts`` (id, words), or 0 below ``least``."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, known = None, np.zeros(0, np.uint64)
        for batch in batches:
            found = []
            for words_a, words_b in zip(batch.column(2), batch.column(3), strict=True):
                if words_a.as_py() != centre:
                    centre = words_a.as_py()
                    known = shingles(np.frombuffer(centre, "<u4"))
                other = shingles(np.frombuffer(words_b.as_py(), "<u4"))
                found.append(aligned_similarity(known, other, least))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found, pa.float64())], names=["a", "b", "similarity"])

    a, b = (texts.select(F.col("id").alias(x), F.col("words").alias(f"words_{x}")) for x in "ab")
    joined = pairs.join(b, "b").join(a, "a").select("a", "b", "words_a", "words_b")
    id_type = pairs.schema["a"].dataType.simpleString()
    return joined.mapInArrow(align, f"a {id_type}, b {id_type}, similarity double")


def _alike(pairs: DataFrame, texts: DataFrame, words: DataFrame, least: float) -> DataFrame:
    """The links among ``pairs`` (a, b): texts of fitting length that share enough
    sketches and whose alignment reaches ``least``."""
    a, b = (texts.select(F.col("id").alias(x), F.col("length").alias(f"length_{x}"), F.col("sketches").alias(f"sketches_{x}")) for x in "ab")
    fits = F.least("length_a", "length_b") >= least * F.greatest("length_a", "length_b") - 1e-9
    enough = F.size(F.array_intersect("sketches_a", "sketches_b")) >= SHARED_SKETCHES
    promising = staged(pairs.join(a, "a").join(b, "b").where(fits & enough).select("a", "b"), "pairs")
    found = staged(compared(promising, words, least), "pairs")
    return found.where(F.col("similarity") >= least).select("a", "b")


def _next_pairs(buckets: DataFrame, classes: DataFrame, turn: int) -> DataFrame:
    """Pairs of texts of different classes that share a bucket.  Each class of a bucket
    sends one text, and each of these meets a few others, which change with ``turn``.
    Buckets of few classes have all their pairs of classes compared.

    In even turns a class sends the text that shares most sketches with other
    classes: where two large classes touch, that is the text between them.  In odd
    turns chance decides."""
    member = buckets.join(classes, F.col("id") == F.col("node"), "left").select("key", "size", "id", F.coalesce("component", "id").alias("class"))
    sizes = member.groupBy("key", "class").agg(F.count(F.lit(1)).alias("own"))
    shared = member.join(sizes, ["key", "class"]).where("own < size")
    shared = staged(shared.select("key", "class", "id", (F.col("size") - F.col("own")).alias("foreign")), "mixed-buckets")
    chance = F.xxhash64("key", "id", F.lit(turn))
    choice = F.min_by("id", F.struct(chance, "id"))
    if turn % 2 == 0:
        touching = shared.groupBy("id").agg(F.sum("foreign").alias("touching"))
        shared, choice = shared.join(touching, "id"), F.max_by("id", F.struct("touching", "id"))
    sent = shared.groupBy("key", "class").agg(choice.alias("id"))
    order = Window.partitionBy("key").orderBy(chance, "id")
    others = F.array_compact(F.array(*[F.lead("id", i).over(order) for i in range(1, _NEIGHBOURS + 1)]))
    met = sent.withColumn("others", others).select("id", F.explode("others").alias("other"))
    return met.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _rare_shingles(texts: DataFrame, least: float) -> DataFrame:
    """The rarest shingles of ``texts`` (id, class, length, words): as many as it takes that
    two texts as similar as ``least`` share one.  Per shingle also its ``reach``: the length of the
    longest text that can be as similar, if this is the rarest shingle they have in common.

    The rarest shingle that two texts have in common stands at the same point of one order over
    all shingles, so they share at most the shingles that follow it in either text."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, words in enumerate(batch.column(1)):
                found = shingles(np.frombuffer(words.as_py(), "<u4")).astype(np.int64)
                ids = pa.repeat(batch.column(0)[i], len(found))
                yield pa.record_batch([ids, pa.array(found)], names=["id", "shingle"])

    id_type = texts.schema["id"].dataType.simpleString()
    found = staged(texts.select("id", "words").mapInArrow(listed, f"id {id_type}, shingle long"), "shingles")
    # A shingle of one text comes first in the order and meets no other; counting them is enough.
    common = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    own = Window.partitionBy("id")
    follow = F.count(F.lit(1)).over(own) - F.row_number().over(own.orderBy("texts", "shingle")) + 1
    ranked = found.join(common, "shingle").select("id", "shingle", follow.alias("follow"))
    reach = F.col("follow") * ((1 + least) / least) - F.col("length") + 1e-6
    reaching = ranked.join(texts.select("id", "class", "length"), "id").withColumn("reach", reach)
    return reaching.where(F.col("reach") >= least * F.col("length")).select("id", "class", "length", "shingle", "reach")


def _side(rows: DataFrame, name: str) -> DataFrame:
    return rows.select("shingle", *[F.col(c).alias(f"{c}_{name}") for c in rows.columns if c != "shingle"])


def _groups_that_meet(rare: DataFrame, least: float) -> DataFrame:
    """Which texts of different classes can still be linked by a shingle of ``rare``
    (see ``_rare_shingles``), told by their class and length: shingle, class_a, length_a, class_b, length_b.

    The near copies of a large class have few lengths, so a text that is too different from all
    of them is ruled out once and not for each."""
    groups = rare.groupBy("shingle", "class", "length").agg(F.max("reach").alias("reach"))
    a, b = _side(groups.where("reach >= length"), "a"), _side(groups, "b")
    fits = F.col("length_a").between(least * F.col("length_b") - 1e-9, F.least("length_b", "reach_b"))
    met = a.join(b, "shingle").where(fits & F.expr("length_b <= reach_a AND class_a != class_b"))
    return met.select("shingle", "class_a", "length_a", "class_b", "length_b")


def _remaining_links(buckets: DataFrame, classes: DataFrame, texts: DataFrame, words: DataFrame, least: float) -> DataFrame:
    """Every link (a, b) between texts of different classes, among the texts that share
    a bucket with another class.

    Texts meet by their rarest shingles.  A passage or form that many unlike texts have in common
    is not among these, so crowded buckets cost no more than others.  Texts of one class don't meet."""
    member = buckets.join(classes, F.col("id") == F.col("node"), "left").select("key", "id", F.coalesce("component", "id").alias("class"))
    mixed = member.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    left = member.join(mixed, "key", "left_semi").select("id", "class").distinct()
    left = staged(left.join(texts.select("id", "length"), "id").join(words, "id"), "unsettled-texts", "zstd")
    rare = staged(_rare_shingles(left, least), "rare-shingles")
    met = _groups_that_meet(rare, least)
    met = met.join(_side(rare, "a"), ["shingle", "class_a", "length_a"]).where("length_b <= reach_a")
    met = met.join(_side(rare, "b"), ["shingle", "class_b", "length_b"]).where("length_a <= reach_b")
    pairs = met.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()
    return staged(compared(staged(pairs, "pairs"), left.select("id", "words"), least), "pairs").where(F.col("similarity") >= least).select("a", "b")


def near_duplicate_classes(documents: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id and ``class_id``, the smallest doc_id among
    the documents linked to it by copies and near copies.

    Copies are folded first, so they cost one sketch and no pairs.  Texts that
    share a sketch form a bucket.  All are compared with its centre, the text that
    shares most sketches with others, which joins most near copies at once.  Then one text
    of each class left in a bucket meets those of a few others, turn after turn, until
    these join no more classes; the work of a turn grows with the buckets' entries, not
    with their pairs.  Similar texts that are still apart, because they stay among many unlike
    ones in all their buckets, are then found by their rarest shingles, which misses none.

    Documents without words (null, empty, blank) are copies of one another.  Rows with a
    null doc_id are left out, and equal rows come back once each.
    """
    rows = staged(sketched(documents.where("doc_id is not null")), "sketches", "zstd")
    folded = staged(rows.groupBy("digest").agg(F.min("doc_id").alias("id")), "distinct-texts")
    length = F.greatest(F.octet_length("words") / 4 - SHINGLE_WORDS + 1, F.lit(1))
    first = rows.select("doc_id", "digest", length.alias("length"), "sketches").join(
        folded.select(F.col("id").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi"
    )
    texts = first.withColumnRenamed("doc_id", "id").dropDuplicates(["id"])
    keyed = texts.select("id", F.explode("sketches").alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    buckets = staged(keyed.join(shared, "key"), "buckets")
    reach = staged(buckets.groupBy("id").agg(F.sum("size").alias("reach")), "shared-texts")
    texts = staged(texts.join(reach, "id", "left_semi"), "shared-texts")
    wanted = texts.select(F.col("id").alias("doc_id"), "digest")
    words = rows.select("doc_id", "digest", "words").join(wanted, ["doc_id", "digest"], "left_semi")
    words = staged(words.select(F.col("doc_id").alias("id"), "words").dropDuplicates(["id"]), "shared-words", "zstd")

    centre = buckets.join(reach, "id").groupBy("key").agg(F.max_by("id", F.struct("reach", "id")).alias("a"))
    pairs = staged(buckets.join(centre, "key").where("id != a").select("a", F.col("id").alias("b")).distinct(), "pairs")
    links, tried = _alike(pairs, texts, words, least), pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    classes, turn, idle = connected_components(links), 0, 0
    while idle < 2:  # one turn of either kind
        pairs = staged(_next_pairs(buckets, classes, turn).join(tried, ["a", "b"], "left_anti"), "pairs")
        found = _alike(pairs, texts, words, least)
        tried, turn, idle = tried.unionByName(pairs), turn + 1, idle + 1
        if not found.isEmpty():
            links, idle = links.unionByName(found), 0
            classes = connected_components(links)
    missed = _remaining_links(buckets, classes, texts, words, least)
    if not missed.isEmpty():
        classes = connected_components(links.unionByName(missed))
    linked = folded.join(classes, F.col("id") == F.col("node"), "left")
    named = linked.select("digest", F.coalesce("component", "id").alias("class_id"))
    return rows.select("doc_id", "digest").join(named, "digest").select("doc_id", "class_id")


def without_near_duplicates(documents: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``documents`` with one row of each class of near duplicates: that of the
    smallest doc_id.  Of rows with equal doc_id and text one is kept.  Columns stay;
    rows with a null doc_id are kept."""
    kept = near_duplicate_classes(documents, least).where("doc_id = class_id").select("doc_id").distinct()
    once = documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(documents.columns)
    return once.unionByName(documents.where("doc_id is null"))
