"""Tokenising documents and packing them into fixed-length training sequences.

Packing is best fit by minimum bin slack.  Only the number of pieces of each
length matters for the plan, and lengths are bounded by the sequence length,
so the plan is made from one small histogram however large the corpus is:
each sequence starts from the longest piece left, and a subset-sum search over
the lengths still available finds the combination that fills it best.
"""

from __future__ import annotations

import json
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quakelake.llm.staging import staged, with_position

SEQUENCE_TOKENS = 1024
END_ID = 2

#: How byte-level BPE vocabularies of this family cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary:
    printable Latin-1 bytes stand for themselves, the others for U+0100 onwards."""
    plain = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_bpe(path: str) -> tiktoken.Encoding:
    """The encoder for a byte-level BPE vocabulary file of the ``tokenizers``
    library.  It gives the same ids, several times faster."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)
    model = vocabulary["model"]
    merged = 256 + len(model["merges"])  # ids from here on are special tokens
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in word): i for word, i in model["vocab"].items() if i < merged}
    special = {token["content"]: token["id"] for token in vocabulary.get("added_tokens", [])}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """One row per piece: doc_id, piece (from 0), start, length, and ``ids``,
    the piece's token ids as little-endian unsigned 32-bit numbers.

    Every document ends with ``end_id``; a null text is empty and gives that
    id alone.  A special token spelled out in a text gets its own id.  A
    document longer than ``capacity`` is cut into full pieces behind a first
    piece that takes the remainder.  ``tokenizer_path`` must be readable on
    every executor.
    """

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(tokenizer_path)
        for batch in batches:
            docs, pieces, starts, lengths, ids = [], [], [], [], []

            def rows() -> pa.RecordBatch:
                arrays = [
                    pa.array(docs, batch.schema.field(0).type),
                    pa.array(pieces, pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array(ids, pa.binary()),
                ]
                return pa.record_batch(arrays, names=["doc_id", "piece", "start", "length", "ids"])

            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                tokens = array("I", bpe.encode(text.as_py() or "", allowed_special="all"))
                tokens.append(end_id)
                total = len(tokens)
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    docs.append(doc)
                    pieces.append(piece)
                    starts.append(a)
                    lengths.append(b - a)
                    ids.append(tokens[a:b].tobytes())
                if len(docs) > 4000:
                    yield rows()
                    docs, pieces, starts, lengths, ids = [], [], [], [], []
            yield rows()

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return documents.select("doc_id", "text").mapInArrow(tokenise, schema)


def fullest(counts: dict[int, int], space: int) -> list[tuple[int, int]]:
    """The (length, how many) combination of available pieces with the largest
    sum within ``space``.  Bit n of ``sums`` says that a sum of n can be made."""
    sums, steps, mask = 1, [], (1 << (space + 1)) - 1
    for length in sorted((x for x, n in counts.items() if n and x <= space), reverse=True):
        left, chunk = min(counts[length], space // length), 1
        while left:
            take = min(chunk, left)
            steps.append((length, take, sums))
            sums |= (sums << length * take) & mask
            left, chunk = left - take, chunk * 2
        if sums >> space & 1:
            break
    total, chosen = sums.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return list(chosen.items())


def packing_plan(counts: dict[int, int], capacity: int) -> dict[str, np.ndarray]:
    """Where the pieces of each length go.  Every entry covers the pieces of
    one ``length`` from queue position ``first`` on: ``each`` of them per
    sequence, in sequences from ``sequence`` on, at ``offset``."""
    counts = {x: n for x, n in counts.items() if n}
    used = dict.fromkeys(counts, 0)
    entries, sequence = [], 0
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        pattern = dict(fullest(counts, capacity - longest))
        counts[longest] += 1
        pattern[longest] = pattern.get(longest, 0) + 1
        times = min(counts[x] // n for x, n in pattern.items())
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            entries.append((length, used[length], n, sequence, offset))
            offset += n * length
            used[length] += n * times
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        sequence += times
    entries.sort()
    table = np.array(entries, np.int64).reshape(-1, 5)
    return dict(zip(("length", "first", "each", "sequence", "offset"), table.T, strict=True))


def packed(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds sequence_id and offset to ``pieces`` (doc_id, piece, length, and any
    other columns), so that the pieces of a sequence fill it gaplessly from 0.

    ``length`` must lie between 1 and ``capacity``.  ``pieces`` is read twice,
    so pass a written table.  No rows give no rows.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    queued = with_position(pieces, ["length"], ["doc_id", "piece"], ["doc_id", "piece"], "queue_position")
    return _placed(queued, histogram, capacity)


def _placed(queued: DataFrame, histogram: dict[int, int], capacity: int) -> DataFrame:
    """Puts every piece where the plan wants the piece of its length and ``queue_position``."""
    plan = packing_plan(histogram, capacity)
    lengths, firsts = plan["length"], plan["first"]
    # One ascending key per entry: entries of a length follow each other by queue position.
    longest_queue = max(histogram.values(), default=0) + 1
    keys = lengths * longest_queue + firsts

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, position: pa.Array) -> pa.Array:
        size, queued = length.to_numpy(), position.to_numpy()
        at = np.searchsorted(keys, size * longest_queue + queued, "right") - 1
        turn, within = np.divmod(queued - firsts[at], plan["each"][at])
        found = [pa.array(plan["sequence"][at] + turn), pa.array(plan["offset"][at] + within * size)]
        return pa.StructArray.from_arrays(found, ["sequence_id", "offset"])

    placed = queued.withColumn("place", place("length", "queue_position"))
    return placed.select("*", "place.sequence_id", "place.offset").drop("queue_position", "place")


def in_turn(pieces: DataFrame) -> DataFrame:
    """Adds to each piece the task that makes it (``slot``) and how many pieces of
    its length that task made before (``turn``).  Write the result once before using it."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot, made = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            turns = []
            for length in batch.column("length").to_pylist():
                turns.append(made[length])
                made[length] += 1
            yield batch.append_column("slot", pa.array([slot] * len(turns), pa.int64())).append_column("turn", pa.array(turns, pa.int64()))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.mapInArrow(number, f"{schema}, slot long, turn long")


def packed_where_made(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Like ``packed``, for written ``in_turn`` pieces that carry their token ids.
    Pieces queue in the order in which tasks made them, so the ids need not move."""
    sizes = staged(pieces.groupBy("length", "slot").agg(F.count(F.lit(1)).alias("made")), "queue-sizes")
    histogram = {r["length"]: r["made"] for r in sizes.groupBy("length").agg(F.sum("made").alias("made")).collect()}
    earlier = Window.partitionBy("length").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    before = staged(sizes.select("length", "slot", F.coalesce(F.sum("made").over(earlier), F.lit(0)).alias("before")), "queue-offsets")
    queued = pieces.join(before, ["length", "slot"]).withColumn("queue_position", F.col("before") + F.col("turn"))
    return _placed(queued.select(*[c for c in pieces.columns if c not in ("slot", "turn")], "queue_position"), histogram, capacity)


def sequences(packed_pieces: DataFrame) -> DataFrame:
    """The training sequences themselves: sequence_id and ``ids``, the token ids
    of its pieces in order.  ``packed_pieces`` must carry ``ids``."""
    parts = packed_pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b"").cast("binary"), lambda whole, part: F.concat(whole, part["ids"]))
    return parts.select("sequence_id", joined.alias("ids"))
