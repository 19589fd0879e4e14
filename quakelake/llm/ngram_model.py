"""An interpolated modified Kneser-Ney bigram model, counted by Spark.

Counts are merged per range of hash values and stored as sorted arrays, one set
of files per range.  Tasks that score texts map these files into memory, so the
model may outgrow a worker's memory, and look up whole blocks of words at once.

A word is a run of bytes other than white space, in lower case (A-Z); one end
follows every text and counts as a word.  The probability of w after v is

    (c(vw) - D(c(vw))) / c(v) + rest(v) * p(w)

where ``rest(v)`` is what the discounts D took off v's words, and p(w) is the
discounted share of different words that w follows, mixed the same way with an
even share for every known word and one unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelake.llm.shared_files import mapped_array, save_array
from quakelake.llm.staging import staged, text_groups
from quakelake.llm.textblocks import Block, blocks, lower_ascii, span_hashes, word_spans
from quakelake.session import run_folder

_END = np.uint64(0x0E0D0E0D0E0D0E0D)
_BEGIN = np.uint64(0x0B0E0B0E0B0E0B0E)
_HALF = np.uint64(32)
_HELD_WORDS = 4_000_000

_COUNTS = "kind string, shard int, keys binary, counts binary"


def block_words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a block's words with an end after every text, and where each text begins."""
    starts, ends, first = word_spans(block)
    words = span_hashes(lower_ascii(block.data), starts, ends)
    return np.insert(words, first[1:], _END), first[:-1] + np.arange(len(first) - 1)


def word_pairs(words: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Keys of each word with the one before: half a key from either hash."""
    before = np.roll(words, 1)
    before[begins] = _BEGIN
    return before >> _HALF << _HALF | words >> _HALF


def summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with their summed counts."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    if counts is None:
        return keys[first], np.diff(np.append(first, len(keys)))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _shard_rows(kind: str, keys: np.ndarray, counts: np.ndarray, shards: int, bits: int = 64) -> pa.RecordBatch:
    """One row for every range of keys that has any."""
    cuts = np.searchsorted(keys, _bounds(shards, bits).astype(keys.dtype))
    cuts = np.append(cuts, len(keys))
    full = np.flatnonzero(np.diff(cuts))
    return pa.record_batch(
        [
            pa.array([kind] * len(full), pa.string()),
            pa.array(full.astype(np.int32)),
            pa.array([keys[cuts[i] : cuts[i + 1]].tobytes() for i in full], pa.binary()),
            pa.array([counts[cuts[i] : cuts[i + 1]].astype("<u4").tobytes() for i in full], pa.binary()),
        ],
        names=["kind", "shard", "keys", "counts"],
    )


def _bounds(shards: int, bits: int) -> np.ndarray:
    """The smallest key of every range."""
    return np.array([(i << bits) // shards for i in range(shards)], np.uint64)


def _save_counts(path: str, keys: np.ndarray, counts: np.ndarray) -> None:
    """Stores counts in four bytes each, or in eight where one doesn't fit."""
    save_array(f"{path}.keys", keys)
    save_array(f"{path}.counts", counts.astype("<u4" if counts.max(initial=0) < 1 << 32 else "<u8"))


def _merged(table: pa.Table, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([np.frombuffer(x.as_py(), dtype) for x in table["keys"]])
    counts = np.concatenate([np.frombuffer(x.as_py(), "<u4") for x in table["counts"]])
    return summed(keys, counts.astype(np.int64))


def discounts(ones: int, twos: int, threes: int, fours: int) -> np.ndarray:
    """What to take off a count of 0, 1, 2, and 3 or more, from how many entries
    have a count of 1 to 4.  Half a count where a small or odd corpus gives no
    usable discount, so that something is always left for unseen words."""
    if not (ones and twos and threes and fours):
        return np.array([0.0, 0.5, 0.5, 0.5])
    y = ones / (ones + 2 * twos)
    found = np.array([0.0, 1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes])
    usable = (found > 0) & (found < np.arange(4))
    return np.where(usable | (np.arange(4) == 0), found, 0.5)


@dataclass(frozen=True)
class BigramModel:
    """Where a model's files are, and its totals."""

    folder: str
    shards: int
    train_words: int
    vocabulary: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    distinct_pairs: int
    word_rest: float


def learn(documents: DataFrame) -> BigramModel:
    """Counts all of ``documents`` (text) and stores the model in the shared folder.
    A null text is empty; without rows every word is unknown."""
    spark = documents.sparkSession
    shards, folder = text_groups(documents), run_folder(spark, "llm/bigrams")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            words, pairs = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            yield _shard_rows("words", *summed(words), shards)
            yield _shard_rows("pairs", *summed(pairs), shards)

        for batch in batches:
            for block in blocks(batch.column(0)):
                words, begins = block_words(block)
                held.append((words, word_pairs(words, begins)))
                if sum(len(x[0]) for x in held) > _HELD_WORDS:
                    yield from flush()
        if held:
            yield from flush()

    def totals_of(kind: str, shard: int, counts: np.ndarray) -> pa.RecordBatch:
        total = np.array([counts.sum(), len(counts), *(np.count_nonzero(counts == n) for n in (1, 2, 3, 4))], "<i8")
        columns = [pa.array([f"{kind} total"]), pa.array([shard], pa.int32()), pa.array([total.tobytes()]), pa.array([b""])]
        return pa.record_batch(columns, names=["kind", "shard", "keys", "counts"])

    def merge(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        """Stores one range.  Passes on its totals, and how many words each word follows."""
        kind, shard = key[0].as_py(), key[1].as_py()
        keys, counts = _merged(table, "<u8")
        _save_counts(f"{folder}/{kind}-{shard}", keys, counts)
        totals = totals_of(kind, shard, counts)
        if kind == "words":
            return pa.Table.from_batches([totals])
        first = np.flatnonzero(np.concatenate([[True], keys[1:] >> _HALF != keys[:-1] >> _HALF]))
        save_array(f"{folder}/before-{shard}.keys", keys[first] >> _HALF << _HALF)
        parts = [np.add.reduceat(x, first, dtype="<f8") for x in (counts, counts == 1, counts == 2, counts > 2)]
        save_array(f"{folder}/before-{shard}.counts", np.stack(parts, axis=1))
        followed = _shard_rows("followed", *summed((keys << _HALF) >> _HALF), shards, bits=32)
        return pa.Table.from_batches([totals, followed])

    def merge_followed(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        shard = key[1].as_py()
        keys, counts = _merged(table, "<u8")
        _save_counts(f"{folder}/followed-{shard}", keys << _HALF, counts)
        return pa.Table.from_batches([totals_of("followed", shard, counts)])

    counted = documents.select("text").mapInArrow(count, _COUNTS)
    stored = staged(counted.groupBy("kind", "shard").applyInArrow(merge, _COUNTS), "bigram-totals")
    followed = stored.where("kind = 'followed'").groupBy("kind", "shard").applyInArrow(merge_followed, _COUNTS)
    totals = stored.where("kind like '% total'").unionByName(staged(followed, "word-totals")).select("kind", "keys").collect()
    sums = {kind: np.zeros(6, np.int64) for kind in ("words total", "pairs total", "followed total")}
    for kind, total in totals:
        sums[kind] = sums[kind] + np.frombuffer(total, "<i8")
    words, pairs, follow = sums["words total"], sums["pairs total"], sums["followed total"]
    taken = discounts(*follow[2:].tolist())
    rest = taken[1] * follow[2] + taken[2] * follow[3] + taken[3] * (follow[1] - follow[2] - follow[3])
    return BigramModel(
        folder, shards, int(words[0]), int(words[1]), discounts(*pairs[2:].tolist()), taken,
        int(follow[0]), float(rest / follow[0]) if follow[0] else 1.0,
    )


class _Lookup:
    """Values stored for sorted keys, over all ranges of one kind."""

    def __init__(self, model: BigramModel, kind: str, dtype: str, width: int = 1):
        self._name, self._dtype, self._width = f"{model.folder}/{kind}", dtype, width
        self._bounds = _bounds(model.shards, 64)
        self._files: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The values of ``keys``, which ascend; 0 where a key isn't stored."""
        found = np.zeros((len(keys), self._width))
        cuts = np.append(np.searchsorted(keys, self._bounds), len(keys))
        for shard in np.flatnonzero(np.diff(cuts)).tolist():
            if shard not in self._files:
                stored, values = mapped_array(f"{self._name}-{shard}.keys", "<u8"), mapped_array(f"{self._name}-{shard}.counts", self._dtype)
                if self._dtype == "<u4" and len(values) > len(stored):
                    values = values.view("<u8")
                self._files[shard] = stored, values.reshape(-1, self._width)
            stored, values = self._files[shard]
            part = keys[cuts[shard] : cuts[shard + 1]]
            if len(stored):
                at = np.minimum(np.searchsorted(stored, part), len(stored) - 1)
                found[cuts[shard] : cuts[shard + 1]] = np.where((stored[at] == part)[:, None], values[at], 0)
        return found


def scored(documents: DataFrame, model: BigramModel) -> DataFrame:
    """Per document: doc_id, n_tokens, n_known (words seen in training, the end
    included), base_score (log10 of the add-one unigram probability) and score
    (log10 of the model's).  A null text is empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _Lookup(model, "words", "<u4")
        pair_counts = _Lookup(model, "pairs", "<u4")
        contexts = _Lookup(model, "before", "<f8", 4)
        follows = _Lookup(model, "followed", "<u4")
        even = 1 / (model.vocabulary + 1)

        def of_words(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            seen = counts(words)[:, 0]
            after = follows(words >> _HALF << _HALF)[:, 0]
            share = after - model.word_discounts[np.minimum(after, 3).astype(int)]
            return seen, share / max(model.distinct_pairs, 1) + model.word_rest * even

        def of_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            seen = pair_counts(pairs)[:, 0]
            total, *kinds = contexts(pairs >> _HALF << _HALF).T
            known = np.maximum(total, 1)
            rest = np.where(total > 0, sum(d * n for d, n in zip(model.pair_discounts[1:], kinds, strict=True)) / known, 1)
            return (seen - model.pair_discounts[np.minimum(seen, 3).astype(int)]) / known, rest

        for batch in batches:
            for block in blocks(batch.column(1)):
                words, begins = block_words(block)
                distinct, at = np.unique(words, return_inverse=True)
                seen, share = (x[at] for x in of_words(distinct))
                distinct, at = np.unique(word_pairs(words, begins), return_inverse=True)
                own, rest = (x[at] for x in of_pairs(distinct))
                base = np.log10((seen + 1) / (model.train_words + model.vocabulary + 1))
                columns = [
                    np.diff(np.append(begins, len(words))),
                    np.add.reduceat(seen > 0, begins, dtype=np.int64),
                    np.add.reduceat(base, begins),
                    np.add.reduceat(np.log10(own + rest * share), begins),
                ]
                yield pa.record_batch(
                    [batch.column(0).slice(block.first, len(begins)), *map(pa.array, columns)],
                    names=["doc_id", "n_tokens", "n_known", "base_score", "score"],
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double"
    return documents.select("doc_id", "text").mapInArrow(score, schema)
