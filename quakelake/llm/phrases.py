"""Phrases that a language uses more often than its words' frequencies explain.

Phrases are mined length by length over relations of sorted occurrences.  The
relation of length 1 holds, in text order, every word that is frequent enough in some
language; the relation of length k + 1 joins those of length k and 1 where positions
adjoin within a piece of text.  Its groups are counted, and only occurrences of
frequent groups stay before the next length.  Both sides of each join are sorted by
piece and position, so joining them is one pass over two arrays; counting and everything
after it are Spark groupings and joins.

A phrase lies within one piece: texts are cut at ``. , ; : ! ?`` and line ends.
Words are runs of other bytes than space and tab, in lower case (A-Z).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakelake.llm.shared_files import mapped_array, save_array
from quakelake.llm.staging import staged
from quakelake.llm.textblocks import Block, blocks, lower_ascii, span_hashes, word_spans
from quakelake.session import run_folder

LONGEST = 3
LEAST_COUNT = 10

#: A phrase goes if a longer one makes up at least this share of its occurrences.
CONTAINED_SHARE = 0.5

_HELD = 4_000_000
_BLOCK_BYTES = 1 << 21
_INDEX_KEYS = 4_000_000

#: Lower case, and every character that ends a piece as a line end.
_PLAIN = lower_ascii(np.arange(256, dtype=np.uint8))
_PLAIN[[ord(c) for c in ".,;:!?"]] = 0x0A
_ENDS_PIECE = np.isin(np.arange(256), [0x0A, 0x0B, 0x0C, 0x0D])

#: Stands in a relation for the end of a piece and for words that are not frequent.
_NONE = -1


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    langs = batch.column(0).dictionary_encode()
    for code, lang in enumerate(langs.dictionary.to_pylist()):
        yield lang, batch.filter(pc.equal(langs.indices, code))


def _sliced(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts ``data[start:end]``."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[at])]
    return pa.Array.from_buffers(pa.large_string(), len(starts), buffers)


def _hashed_words(block: Block) -> tuple[Block, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The block in plain form, its words' starts and ends, each document's first
    word, and a non-negative 63-bit hash of every word."""
    plain = block._replace(data=_PLAIN[block.data])
    starts, ends, first = word_spans(plain)
    return plain, starts, ends, first, (span_hashes(plain.data, starts, ends) >> np.uint64(1)).astype(np.int64)


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each lang has each word: lang, word, key (its hash), count.  The
    empty word stands for all words of a lang.  ``texts`` has lang and text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray, pa.Array]]] = {}

        def merged(parts: list[tuple[np.ndarray, np.ndarray, pa.Array]]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
            keys, counts = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
            keys, first, back = np.unique(keys, return_index=True, return_inverse=True)
            return keys, np.bincount(back, counts, len(keys)).astype(np.int64), pa.concat_arrays([p[2] for p in parts]).take(pa.array(first))

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                keys, counts, words = merged(parts)
                all_words = [pa.array([""], pa.string()), pa.array([0], pa.int64()), pa.array([int(counts.sum())], pa.int64())]
                for columns in (all_words, [words.cast(pa.string()), pa.array(keys), pa.array(counts)]):
                    yield pa.record_batch([pa.array([lang] * len(columns[0]), pa.string()), *columns], names=["lang", "word", "key", "count"])
            held.clear()

        for batch in batches:
            for lang, part in _by_language(batch):
                for block in blocks(part.column(1), _BLOCK_BYTES):
                    plain, starts, ends, _, hashes = _hashed_words(block)
                    keys, first, counts = np.unique(hashes, return_index=True, return_counts=True)
                    held.setdefault(lang, []).append((keys, counts, _sliced(plain.data, starts[first], ends[first])))
            if sum(len(p[0]) for parts in held.values() for p in parts) > _HELD // 2:
                yield from flush()
        yield from flush()

    rows = texts.select("lang", "text").mapInArrow(count, "lang string, word string, key long, count long")
    return rows.groupBy("lang", "word", "key").agg(F.sum("count").alias("count"))


@dataclass
class GroupIndex:
    """Numbers for a set of keys, kept as sorted arrays that tasks map into memory."""

    folder: str
    shards: int
    _files: dict[int, np.ndarray] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return {"folder": self.folder, "shards": self.shards, "_files": {}}

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of every key, -1 for those not in the set."""
        distinct, back = np.unique(keys, return_inverse=True)
        found, shard = np.full(len(distinct), _NONE, np.int64), distinct % self.shards
        for s in np.unique(shard).tolist():
            if s not in self._files:
                self._files[s] = mapped_array(f"{self.folder}/{s}.keys", "<i8")
            stored, at = self._files[s], np.flatnonzero(shard == s)
            if len(stored):
                place = np.minimum(np.searchsorted(stored, distinct[at]), len(stored) - 1)
                found[at] = np.where(stored[place] == distinct[at], place * self.shards + s, _NONE)
        return found[back]


def indexed(keys: DataFrame) -> tuple[DataFrame, GroupIndex, int]:
    """Numbers the distinct ``key`` values (long, not negative).  Returns key and
    id, the index, and a bound above all ids.  Each task sorts and stores a few million."""
    keys = staged(keys.select("key").distinct(), "phrase-keys")
    shards = keys.count() // _INDEX_KEYS + 1
    index = GroupIndex(run_folder(keys.sparkSession, "llm/phrase-index"), shards)

    def store(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        shard, values = key[0].as_py(), np.sort(rows["key"].drop_null().to_numpy())
        save_array(f"{index.folder}/{shard}.keys", values.astype("<i8"))
        return pa.table({"key": values, "id": np.arange(len(values)) * shards + shard})

    # Every shard has a file, if only an empty one.
    none = keys.sparkSession.range(shards).select(F.lit(None).cast("long").alias("key"), F.col("id").alias("shard"))
    sharded = keys.withColumn("shard", F.col("key") % shards).unionByName(none)
    ids = staged(sharded.groupBy("shard").applyInArrow(store, "key long, id long"), "phrase-ids")
    return ids, index, (ids.agg(F.max("id")).first()[0] or 0) + 1


def word_occurrences(texts: DataFrame, index: GroupIndex) -> DataFrame:
    """The relation of length 1: lang and ``words``, one row per text with the ids
    of its words in order, and -1 before each piece and for any other word."""

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, part in _by_language(batch):
                for block in blocks(part.column(1), _BLOCK_BYTES):
                    plain, starts, _, first, hashes = _hashed_words(block)
                    piece = np.cumsum(_ENDS_PIECE[plain.data])[starts] if len(starts) else starts
                    fresh = np.ones(len(starts), bool)
                    fresh[1:] = piece[1:] != piece[:-1]
                    fresh[first[:-1][first[:-1] < len(starts)]] = True
                    ids = np.insert(index.find(hashes), np.flatnonzero(fresh), _NONE)
                    offsets = first + np.concatenate([[0], np.cumsum(fresh)])[first]
                    words = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
                    yield pa.record_batch([pa.array([lang] * len(words), pa.string()), words], names=["lang", "words"])

    return texts.select("lang", "text").mapInArrow(occurrences, "lang string, words array<long>")


def _joined(groups: np.ndarray, words: np.ndarray, size: int, bound: int) -> np.ndarray:
    """Keys of the groups that start at each position and are one word longer
    than ``size``; -1 where either part is missing."""
    after = np.append(groups[1:], _NONE)
    last = np.concatenate([words[size:], np.full(min(size, len(words)), _NONE)])
    return np.where((groups >= 0) & (after >= 0) & (last >= 0), groups * bound + last, _NONE)


def _flat(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False)


def group_counts(relation: DataFrame, size: int, bound: int) -> DataFrame:
    """Counts the groups one word longer than ``size`` per lang: lang, key, count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[np.ndarray]] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                keys, counts = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.record_batch([pa.array([lang] * len(keys), pa.string()), pa.array(keys), pa.array(counts)], names=["lang", "key", "count"])
            held.clear()

        for batch in batches:
            for lang, part in _by_language(batch):
                keys = _joined(_flat(part.column(1)), _flat(part.column(2)), size, bound)
                held.setdefault(lang, []).append(keys[keys >= 0])
            if sum(len(p) for parts in held.values() for p in parts) > _HELD:
                yield from flush()
        yield from flush()

    rows = relation.select("lang", "groups", "words").mapInArrow(count, "lang string, key long, count long")
    return rows.groupBy("lang", "key").agg(F.sum("count").alias("count"))


def longer_occurrences(relation: DataFrame, size: int, bound: int, index: GroupIndex) -> DataFrame:
    """The relation one word longer than ``size``, with only the groups of ``index``."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _joined(_flat(batch.column(1)), _flat(batch.column(2)), size, bound)
            lengths = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
            offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
            found = pa.ListArray.from_arrays(offsets, pa.array(np.where(keys >= 0, index.find(keys), _NONE)))
            yield pa.record_batch([batch.column(0), found, batch.column(2)], names=["lang", "groups", "words"])

    return relation.select("lang", "groups", "words").mapInArrow(extend, "lang string, groups array<long>, words array<long>")


def frequent_phrases(documents: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """Every word and phrase of up to ``longest`` words that a lang has at least
    ``least`` times: lang, size, phrase, count.  The empty phrase, of size 0, counts all
    words of the lang.  Overlapping occurrences all count.  A null lang is ``und``, a null
    text is empty."""
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = staged(word_counts(texts).where((F.col("count") >= least) | (F.col("word") == "")), "frequent-words")
    known = words.where("word != ''")
    ids, index, bound = indexed(known)
    word_texts = staged(known.select("key", "word").dropDuplicates(["key"]).join(ids, "key").select("id", F.col("word").alias("phrase")), "phrase-texts")
    found = words.select("lang", F.when(F.col("word") == "", 0).otherwise(1).alias("size"), F.col("word").alias("phrase"), "count")
    relation = staged(word_occurrences(texts, index), "occurrences").withColumn("groups", F.col("words"))
    group_texts, groups = word_texts, bound
    for size in range(1, longest):
        if groups * bound >= 1 << 63:
            raise OverflowError("too many frequent phrases to number pairs of them")
        counted = staged(group_counts(relation, size, bound).where(F.col("count") >= least), "frequent-phrases")
        ids, index, groups_next = indexed(counted)
        parts = ids.select("key", F.col("id").alias("new"), F.expr(f"key div {bound}").alias("head"), (F.col("key") % bound).alias("last"))
        heads = group_texts.select(F.col("id").alias("head"), F.col("phrase").alias("head_text"))
        lasts = word_texts.select(F.col("id").alias("last"), F.col("phrase").alias("last_text"))
        named = parts.join(heads, "head").join(lasts, "last")
        named = staged(named.select("key", F.col("new").alias("id"), F.concat_ws(" ", "head_text", "last_text").alias("phrase")), "phrase-texts")
        found = found.unionByName(counted.join(named, "key").select("lang", F.lit(size + 1).alias("size"), "phrase", "count"))
        if size + 1 < longest:
            relation = staged(longer_occurrences(relation, size, bound, index), "occurrences")
        group_texts, groups = named, groups_next
    return found


def _words(phrase: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def collocations(phrases: DataFrame) -> DataFrame:
    """Scores the phrases of two words or more found by ``frequent_phrases``.

    Cut in two, a phrase seen ``a`` times with parts seen ``l`` and ``r`` times scores
    floor(1000000 a a / (l r)); the cut with the lowest score counts, the first of equal
    ones.  Phrases go that mostly occur inside a longer one.  Returns lang, phrase, a, l, r, n (all
    words of the lang) and score.
    """
    phrases = staged(phrases, "phrases")
    longer = phrases.where("size > 1").select("lang", "phrase", "size", F.col("count").alias("a"))
    parts = phrases.where("size > 0")
    cut = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cut = cut.withColumn("first", _words(F.col("phrase"), 1, F.col("k")))
    cut = cut.withColumn("rest", _words(F.col("phrase"), F.col("k") + 1, F.col("size") - F.col("k")))
    left = parts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r"))
    whole = "cast({} as decimal(19, 0))"
    exact = f"(1000000 * {whole.format('a')} * {whole.format('a')}) div ({whole.format('l')} * {whole.format('r')})"
    scored = cut.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn("score", F.expr(exact))
    lowest = scored.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # A phrase inside a much longer one is also inside one that is longer by a word and no rarer.
    inner = F.array(_words(F.col("phrase"), 1, F.col("size") - 1), _words(F.col("phrase"), 2, F.col("size") - 1))
    around = longer.where("size > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("outer"))
    around = around.groupBy("lang", "phrase").agg(F.max("outer").alias("outer"))
    kept = lowest.join(around, ["lang", "phrase"], "left").where(F.col("outer").isNull() | (F.col("outer") < CONTAINED_SHARE * F.col("a")))
    totals = phrases.where("size = 0").select("lang", F.col("count").alias("n"))
    return kept.join(totals, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def best_collocations(scored: DataFrame, most: int) -> DataFrame:
    """Each lang's first ``most`` phrases by score, count and phrase, with their rank."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
