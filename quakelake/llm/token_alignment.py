"""How the tokens of two vocabularies line up, and which pairs belong together.

Every text is cut by a byte-level BPE (side A) and a sentencepiece model (side B).
Where tokens of both end at the same byte they are linked, and these places cut the
tokens into groups that cover the same bytes.

How often a pair of ids is linked in the whole collection is counted outside of
memory.  Tasks write the links of some millions of tokens as one run: its distinct
pairs in side-major order (all pairs of a B id together), cut into ranges of B ids,
and for each document the places of its links in that list.  Runs are zstd-compressed.
One task per range merges the sorted runs with a heap, a bounded number at a time; as
all pairs of a B id are then together, its highest count is known at once.  Each run is
read once more beside the merged counts, and gives its documents what their links add up to.
"""

from __future__ import annotations

import heapq
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelake.llm.packing import byte_bpe
from quakelake.llm.shared_files import located, mapped_array, save_array, written
from quakelake.llm.staging import staged
from quakelake.session import run_folder

#: Links in one run.
RUN_LINKS = 4_000_000

#: Runs merged at once by one task.
FAN_IN = 128

#: Ranges of B ids, each merged on its own.
RANGES = 64

_B = np.uint64(32)
_ZSTD = pa.ipc.IpcWriteOptions(compression="zstd")


class Side(NamedTuple):
    """What a vocabulary's ids stand for."""

    bytes_of: list[bytes]
    lengths: np.ndarray
    digits: np.ndarray  # decimal text of each id, one row of bytes with room for a sign behind it
    widths: np.ndarray


def _side(bytes_of: list[bytes]) -> Side:
    numbers = [str(i).encode() for i in range(len(bytes_of))]
    digits = np.zeros((len(numbers), len(numbers[-1]) + 1), np.uint8)
    for i, number in enumerate(numbers):
        digits[i, : len(number)] = np.frombuffer(number, np.uint8)
    return Side(bytes_of, np.array([len(b) for b in bytes_of]), digits, np.array([len(n) for n in numbers]))


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that every id of a sentencepiece model stands for."""
    return [
        bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(model.get_piece_size())
    ]


class Alignment(NamedTuple):
    """The links of some documents and what the groups look like."""

    pairs: np.ndarray  # B id and A id of each link
    links: np.ndarray  # per document
    groups: pa.Array


def _cuts(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)])


def align(a: np.ndarray, b: np.ndarray, per_doc: np.ndarray, side_a: Side, side_b: Side) -> Alignment:
    """Links the tokens ``a`` and ``b`` of documents that stand one after another.
    ``per_doc`` has each document's number of tokens on both sides, in two rows."""
    ends_a, ends_b = np.cumsum(side_a.lengths[a]), np.cumsum(side_b.lengths[b])
    place = np.searchsorted(ends_b, ends_a)
    linked_a = np.flatnonzero(ends_b[np.minimum(place, max(len(b) - 1, 0))] == ends_a) if len(b) else np.zeros(0, np.int64)
    linked_b = place[linked_a]
    pairs = b[linked_b].astype(np.uint64) << _B | a[linked_a].astype(np.uint64)
    doc_a, doc_b = _cuts(per_doc[0]), _cuts(per_doc[1])
    links = np.diff(np.searchsorted(linked_a, doc_a))

    # Each group's A tokens come first, then its B tokens; a sign follows every id.
    last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    last_a[linked_a] = 1
    last_b[linked_b] = 1
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    at_a = np.arange(len(a)) + np.concatenate([[0], linked_b + 1])[group_a]
    at_b = np.arange(len(b)) + (linked_a[group_b] + 1 if len(linked_a) else 0)
    width = max(side_a.digits.shape[1], side_b.digits.shape[1])
    rows, sizes = np.zeros((len(a) + len(b), width), np.uint8), np.zeros(len(a) + len(b), np.int64)
    for ids, at, last, side, sign in ((a, at_a, last_a, side_a, b"|"), (b, at_b, last_b, side_b, b";")):
        filled = np.zeros((len(ids), width), np.uint8)
        filled[:, : side.digits.shape[1]] = side.digits[ids]
        filled[np.arange(len(ids)), side.widths[ids]] = np.where(last, sign[0], ord(","))
        rows[at], sizes[at] = filled, side.widths[ids] + 1
    ends = (doc_a + doc_b)[1:][per_doc.sum(0) > 0] - 1
    rows[ends, sizes[ends] - 1] = 0  # no sign behind a document's last group
    sizes[ends] -= 1
    offsets = _cuts(sizes)[doc_a + doc_b]
    text = rows.ravel()
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text[text > 0])]
    return Alignment(pairs, links, pa.Array.from_buffers(pa.large_string(), len(links), buffers))


def _save_run(path: str, pairs: np.ndarray, per_doc: np.ndarray, ids: int) -> None:
    """A run: per range of B ids its distinct pairs with their counts, then for
    every link, in the order of documents, its pair's place among all of them."""
    keys, at, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    bounds = np.array([(i * ids + RANGES - 1) // RANGES for i in range(RANGES)], np.uint64) << _B
    cuts = np.append(np.searchsorted(keys, bounds), len(keys))
    _save_batches(f"{path}.pairs", [(keys[i:j], counts[i:j]) for i, j in zip(cuts, cuts[1:], strict=False)])
    with written(f"{path}.links") as file, pa.ipc.new_file(file, pa.schema([("at", pa.uint32())]), options=_ZSTD) as out:
        for i in range(0, len(at), 1 << 20):
            out.write_batch(pa.record_batch([pa.array(at[i : i + (1 << 20)].astype(np.uint32))], names=["at"]))
    save_array(f"{path}.docs", per_doc.astype("<i8"))


def _save_batches(path: str, parts: list[tuple[np.ndarray, np.ndarray]]) -> None:
    schema = pa.schema([("pair", pa.uint64()), ("count", pa.int64())])
    with written(path) as file, pa.ipc.new_file(file, schema, options=_ZSTD) as out:
        for keys, counts in parts:
            out.write_batch(pa.record_batch([pa.array(keys), pa.array(counts.astype(np.int64))], schema=schema))


def _read_batches(path: str, only: int | None = None) -> list[pa.RecordBatch]:
    store, name = located(path)
    with store.open_input_file(name) as file, pa.ipc.open_file(file) as batches:
        return [batches.get_batch(i) for i in (range(batches.num_record_batches) if only is None else [only])]


def aligned(documents: DataFrame, byte_bpe_path: str, pieces_path: str) -> DataFrame:
    """Per document: doc_id, n_a, n_b (tokens), n_groups, n_links, ``groups`` (such as
    ``12,7|9;3|4,4``: ids of A, then of B, in order) and the run that holds its links.

    Texts are encoded with a space in front; special tokens spelled out in a text are plain
    text.  A null or empty text, or one that either vocabulary doesn't give back byte for byte,
    has no tokens.  Write the result once before using it further: computing it
    again would write its runs again.
    """
    folder = run_folder(documents.sparkSession, "llm/links")

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(byte_bpe_path)
        pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        side_a = _side([bpe.decode_single_token_bytes(i) for i in range(bpe.n_vocab)])
        side_b = _side(piece_bytes(pieces))
        pairs, per_doc, path = [], [], f"{folder}/{uuid.uuid4().hex}"
        for batch in batches:
            for part in (batch.slice(i, 200) for i in range(0, len(batch), 200)):
                texts = [text or "" for text in part.column(1).to_pylist()]
                ids = []
                for text, b in zip(texts, pieces.encode(texts, num_threads=1), strict=True):
                    whole = f" {text}".encode()
                    a = bpe.encode_ordinary(f" {text}") if text else []
                    same = text and b"".join(map(side_b.bytes_of.__getitem__, b)) == whole and bpe.decode_bytes(a) == whole
                    ids.append((a, b) if same else ([], []))
                sizes = np.array([[len(x[i]) for x in ids] for i in (0, 1)])
                a, b = (np.concatenate([np.array(x[i], np.int64) for x in ids]) for i in (0, 1))
                found = align(a, b, sizes, side_a, side_b)
                place = np.arange(len(ids)) + sum(map(len, per_doc))
                pairs.append(found.pairs)
                per_doc.append(found.links)
                counts = [*sizes, found.links, found.links]
                columns = [part.column(0), *map(pa.array, counts), found.groups.cast(pa.string()), pa.array([path] * len(ids)), pa.array(place)]
                yield pa.record_batch(columns, names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "run", "place"])
                if sum(map(len, pairs)) > RUN_LINKS:
                    _save_run(path, np.concatenate(pairs), np.concatenate(per_doc), len(side_b.bytes_of))
                    pairs, per_doc, path = [], [], f"{folder}/{uuid.uuid4().hex}"
        if per_doc:
            _save_run(path, np.concatenate(pairs), np.concatenate(per_doc), len(side_b.bytes_of))

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups string, run string, place long"
    return documents.select("doc_id", "text").mapInArrow(tokenise, schema)


def merged(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Adds up sorted (pairs, counts), always the two shortest left."""
    heap = [(len(keys), i, keys, counts) for i, (keys, counts) in enumerate(runs)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, i, *one), (_, _, *other) = heapq.heappop(heap), heapq.heappop(heap)
        keys, counts = (np.concatenate(x) for x in zip(one, other, strict=True))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        keys, counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        heapq.heappush(heap, (len(keys), i, keys, counts))
    return heap[0][2:]


def _pair_counts(runs: DataFrame) -> str:
    """Merges the pairs of all runs; the folder of the results has, for every range,
    the sorted pairs, their counts and whether they are the highest of their B id."""
    folder = run_folder(runs.sparkSession, "llm/pairs")
    part = "range int, path string, batch int"
    parts = runs.select(F.explode(F.sequence(F.lit(0), F.lit(RANGES - 1))).alias("range"), F.concat("run", F.lit(".pairs")).alias("path"))
    parts, most = parts.withColumn("batch", F.col("range")), runs.count()

    def read(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        found = [_read_batches(r["path"], r["batch"])[0] for r in rows.to_pylist()]
        return merged([(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in found])

    def merge_some(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        path = f"{folder}/{uuid.uuid4().hex}.pairs"
        _save_batches(path, [read(rows)])
        return pa.table({"range": pa.array([key[0].as_py()], pa.int32()), "path": [path], "batch": pa.array([0], pa.int32())})

    def merge_all(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        keys, counts = read(rows)
        sides = keys >> _B
        first = np.flatnonzero(np.concatenate([[True], sides[1:] != sides[:-1]])) if len(keys) else np.zeros(0, np.int64)
        highest = np.repeat(np.maximum.reduceat(counts, first), np.diff(np.append(first, len(keys)))) if len(first) else counts
        save_array(f"{folder}/{key[0]}.keys", keys)
        save_array(f"{folder}/{key[0]}.counts", np.stack([counts, counts == highest], 1).astype("<i8"))
        return pa.table({"range": pa.array([key[0].as_py()], pa.int32()), "path": [""], "batch": pa.array([0], pa.int32())})

    while most > FAN_IN:
        sets = -(-most // FAN_IN)
        numbered = parts.withColumn("set", F.pmod(F.xxhash64("path"), F.lit(sets)))
        parts = staged(numbered.groupBy("range", "set").applyInArrow(merge_some, part), "merged-runs")
        most = sets if sets < most else 1
    staged(parts.groupBy("range").applyInArrow(merge_all, part), "merged-runs")
    return folder


def with_link_counts(alignments: DataFrame) -> DataFrame:
    """Adds to every row of ``aligned``, as written once: ``n_best``, its links whose
    pair is linked most often, ties included, among all pairs of their B id, and
    ``count_sum``, how often the pairs of its links are linked in the whole collection."""
    runs = staged(alignments.select("run").distinct(), "runs")
    folder = _pair_counts(runs)

    def stream_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for run in batch.column(0).to_pylist():
                values = []
                for i, part in enumerate(_read_batches(f"{run}.pairs")):
                    if i not in counts:
                        stored = mapped_array(f"{folder}/{i}.keys", "<u8"), mapped_array(f"{folder}/{i}.counts", "<i8").reshape(-1, 2)
                        counts[i] = stored
                    keys = part.column(0).to_numpy()
                    values.append(counts[i][1][np.searchsorted(counts[i][0], keys)])
                totals, cuts = np.concatenate(values), _cuts(mapped_array(f"{run}.docs", "<i8"))
                at = np.concatenate([np.zeros(0, np.uint32), *(b.column(0).to_numpy() for b in _read_batches(f"{run}.links"))])
                sums = np.stack([_cuts(totals[at, i])[cuts] for i in (0, 1)])
                count_sum, n_best = np.diff(sums, axis=1)
                columns = [[run] * len(n_best), np.arange(len(n_best)), n_best, count_sum]
                yield pa.record_batch(list(map(pa.array, columns)), names=["run", "place", "n_best", "count_sum"])

    spread = runs.repartition(max(1, runs.count()), "run")
    back = spread.mapInArrow(stream_back, "run string, place long, n_best long, count_sum long")
    # As many rows as documents: never small enough to copy to every task.
    return alignments.join(back.hint("merge"), ["run", "place"]).drop("run", "place")
