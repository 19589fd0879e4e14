"""Removing passages that the collection holds more than once, byte for byte.

Every string of a fixed length that also starts earlier is removed.  Strings
are found in three steps that never compare documents pairwise:

1. Each string is assigned to an anchor, the byte 32-gram of lowest hash inside
   it.  Equal strings have equal anchors at equal places.  The strings of one
   anchor form a segment of text, and segments that are equal as a whole are
   settled by their hash.
2. Anchors that stand in different segments mark where a repetition begins or
   ends.  Their segments are collected, lined up at the anchor.
3. Suffixes of these segments are sorted column by column, from the last: each
   round puts one symbol before every segment's suffix and updates their order
   (the collection's Burrows-Wheeler transform at that column) and the common
   prefixes of neighbours.  Neighbours that share the full length are repeats.

A passage quoted in very many places has a different segment in each of them.
Such a crowded anchor has its segments taken apart into single strings, which
spread over the cluster by their hash and are settled like whole segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelake.llm.shared_files import mapped_array, save_array
from quakelake.llm.staging import staged, text_groups
from quakelake.llm.textblocks import Block, blocks, mixed, span_hashes
from quakelake.session import run_folder

LENGTH = 100
GRAM = 32
_PLACE_BITS = np.uint64(24)
_PLACE = np.uint64((1 << 24) - 1)
_LONGEST_BLOCK = 1 << 20
_HELD_SEGMENTS = 250_000

#: An anchor with more different segments than this is crowded.
CROWDED = 10_000

#: How segments and anchors travel between tasks, many in one row.
_SEGMENT = np.dtype([("content", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("strings", "<u1")])
_ANCHOR = np.dtype([("anchor", "<u8"), ("content", "<u8"), ("segments", "<u4")])


class Segments(NamedTuple):
    """Runs of strings that share an anchor: strings start at ``start`` and the
    ``strings`` - 1 bytes after it; the anchor stands ``back`` bytes behind ``start``."""

    row: np.ndarray
    start: np.ndarray
    strings: np.ndarray
    back: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def segments(block: Block, length: int) -> Segments:
    """The segments of a block.  ``row`` counts its documents and ``start`` its bytes."""
    data, span = block.data, length - GRAM + 1
    if len(data) < length:
        return Segments(*(np.zeros(0, t) for t in ("i8", "i8", "i8", "i8", "u8", "u8")))
    places = np.arange(len(data) - GRAM + 1)
    grams = span_hashes(data, places, places + GRAM)
    lowest = grams >> _PLACE_BITS << _PLACE_BITS | places.astype(np.uint64)
    width = 1
    while 2 * width <= span:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[: len(data) - length + 1], lowest[span - width :])
    anchors = (lowest & _PLACE).astype(np.int64)
    rows = np.repeat(np.arange(len(block.starts) - 1), np.diff(block.starts))
    starts = np.flatnonzero(rows[: len(anchors)] == rows[length - 1 :])
    anchors, rows = anchors[starts], rows[starts]
    first = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])])) if len(starts) else starts
    strings = np.diff(np.append(first, len(starts)))
    start, anchor = starts[first], anchors[first]
    back = anchor - start
    content = span_hashes(data, start, start + strings + length - 1)
    content = mixed(content ^ (back * 1000 + strings).astype(np.uint64))
    # Anchors have low hashes by choice; scrambled again they spread evenly.
    return Segments(rows[first], start, strings, back, mixed(grams[anchor]), content)


def parts(texts: pa.Array, length: int) -> Iterator[tuple[int, int, Block]]:
    """Blocks with the row of their first document and the bytes before them;
    very long documents come in overlapping blocks."""
    for block in blocks(texts):
        if len(block.data) <= _LONGEST_BLOCK:
            yield block.first, 0, block
            continue
        for at in range(0, len(block.data), _LONGEST_BLOCK):
            data = block.data[at : at + _LONGEST_BLOCK + length - 1]
            yield block.first, at, Block(block.first, data, np.array([0, len(data)]))


def earlier_strings(texts: np.ndarray, present: np.ndarray, age: np.ndarray, length: int) -> np.ndarray:
    """Marks, in lined-up segments, every string that an older segment holds in
    the same columns.  ``texts`` has one row per segment, ``present`` says which
    bytes belong to it, and a smaller ``age`` is older."""
    n, columns = texts.shape
    order, common = np.arange(n), np.zeros(n + 1, np.int64)  # common[i]: prefix shared by suffixes i - 1 and i
    repeats = np.zeros((n, columns), bool)
    for column in range(columns - 1, -1, -1):
        symbols = np.where(present[:, column], texts[:, column].astype(np.int16), np.int16(256))[order]
        moved = np.argsort(symbols, kind="stable")
        ranges = np.stack([moved[:-1] + 1, moved[1:] + 1], axis=1).ravel()
        shared = np.minimum.reduceat(common, ranges)[::2] if n > 1 else common[:0]
        ranked = symbols[moved]
        alike = (ranked[1:] == ranked[:-1]) & (ranked[1:] < 256)
        common = np.concatenate([[0], np.where(alike, shared + 1, 0), [0]])
        order = order[moved]
        if columns - column >= length:
            group = np.flatnonzero(common[:-1] < length)
            oldest = np.repeat(np.minimum.reduceat(age[order], group), np.diff(np.append(group, n)))
            repeats[order, column] = age[order] > oldest
    return repeats


def _joined(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of intervals as separate ones, in order."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > reach[:-1]]) if len(starts) else np.zeros(0, bool)
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)] if len(starts) else reach


_SPANS = "doc_id long, start long, end long"


def _spans(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """Intervals as rows; neighbours that touch within a document are one."""
    order = np.lexsort((starts, docs))
    docs, starts, ends = docs[order], starts[order], ends[order]
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (starts[1:] > ends[:-1])
    first = np.flatnonzero(new)
    last = np.maximum.reduceat(ends, first) if len(first) else ends
    return pa.record_batch([pa.array(x.astype(np.int64)) for x in (docs[first], starts[first], last)], names=["doc_id", "start", "end"])


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _by_shard(kind: str, records: np.ndarray, shard: np.ndarray) -> pa.RecordBatch:
    """One row with all records of each shard."""
    order = np.argsort(shard, kind="stable")
    records, shard = records[order], shard[order]
    first = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1]])) if len(shard) else shard
    cuts = np.append(first, len(records))
    data = [records[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
    columns = [pa.array([kind] * len(first), pa.string()), pa.array(shard[first].astype(np.int32)), pa.array(data, pa.binary())]
    return pa.record_batch(columns, names=["kind", "shard", "data"])


def _records(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), dtype) for x in column])


def _repeated(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of segments by content and age, and which of them, in that order,
    repeat an older one."""
    order = np.lexsort((records["start"], records["doc"], records["content"]))
    content = records["content"][order]
    return order, np.concatenate([[False], content[1:] == content[:-1]])[: len(order)]


def _single_strings(data: np.ndarray, starts: np.ndarray, strings: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every string of some segments: its segment, start and hash."""
    segment = np.repeat(np.arange(len(starts)), strings)
    start = starts[segment] + np.arange(len(segment)) - np.repeat(np.cumsum(strings) - strings, strings)
    return segment, start, span_hashes(data, start, start + length)


class _SharedAnchors:
    """The stored anchors that stand in different segments."""

    def __init__(self, folder: str, shards: int):
        self._folder, self._shards = folder, shards
        self._files: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __call__(self, anchors: np.ndarray) -> np.ndarray:
        """0 for an anchor of one segment, 1 for a shared and 2 for a crowded one."""
        found = np.zeros(len(anchors), np.uint8)
        order = np.argsort(anchors)
        ranked = anchors[order]
        shard = _shard(ranked, self._shards)
        cuts = np.searchsorted(shard, np.arange(self._shards + 1))
        for i in np.flatnonzero(np.diff(cuts)).tolist():
            if i not in self._files:
                self._files[i] = mapped_array(f"{self._folder}/shared-{i}", "<u8"), mapped_array(f"{self._folder}/kinds-{i}", "<u1")
            stored, kinds = self._files[i]
            part = ranked[cuts[i] : cuts[i + 1]]
            if len(stored):
                at = np.minimum(np.searchsorted(stored, part), len(stored) - 1)
                found[order[cuts[i] : cuts[i + 1]]] = np.where(stored[at] == part, kinds[at], 0)
        return found


def repeated_spans(documents: DataFrame, length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """Intervals of bytes (doc_id, start, end) that cover every string of
    ``length`` bytes that also starts earlier: in a smaller doc_id, or earlier in
    the same document.  Intervals of a document may touch or overlap.

    ``documents`` has doc_id long and text; rows with a null in either, and texts
    shorter than ``length``, give nothing.  It is read three times, once for its
    size alone.  ``crowded`` decides how an anchor's segments are compared, not
    what is found.
    """
    rows = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    shards, folder = text_groups(rows), run_folder(documents.sparkSession, "llm/anchors")
    width = length - GRAM

    def dealt(records: np.ndarray) -> tuple[np.ndarray, Iterator[pa.RecordBatch]]:
        """Sends the first segment of each content to be settled, and its repeats on
        as they are.  Also returns which segments are first."""
        order, repeat = _repeated(records)
        first, repeats = records[order[~repeat]], records[order[repeat]]
        rows = _by_shard("segments", first, _shard(first["content"], shards)), _by_shard("repeats", repeats, repeats["doc"] % shards)
        return order[~repeat], iter(rows)

    def anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
            records, anchors = (np.concatenate(x) for x in zip(*held, strict=True))
            first, rows = dealt(records)
            yield from rows
            found, at, segments_of = np.unique(anchors[first], return_index=True, return_counts=True)
            summary = np.empty(len(found), _ANCHOR)
            summary["anchor"], summary["content"], summary["segments"] = found, records["content"][first[at]], segments_of
            yield _by_shard("anchors", summary, _shard(found, shards))

        held, size = [], 0
        for batch in batches:
            docs = batch.column(0).to_numpy()
            for first, before, block in parts(batch.column(1), length):
                s = segments(block, length)
                records = np.empty(len(s.row), _SEGMENT)
                records["content"], records["doc"], records["strings"] = s.content, docs[first + s.row], s.strings
                records["start"] = s.start - block.starts[s.row] + before
                held.append((records, s.anchor))
                size += len(records)
                if size > _HELD_SEGMENTS:
                    yield from flush(held)
                    held, size = [], 0
        if held:
            yield from flush(held)

    def settle(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        kind, shard = key[0].as_py(), key[1].as_py()
        if kind == "anchors":
            store_shared(shard, _records(table["data"], _ANCHOR))
            return pa.table({name: pa.array([], pa.int64()) for name in ("doc_id", "start", "end")})
        records = _records(table["data"], _SEGMENT)
        if kind == "segments":
            order, repeat = _repeated(records)
            records = records[order[repeat]]
        starts = records["start"].astype(np.int64)
        return pa.Table.from_batches([_spans(records["doc"], starts, starts + records["strings"] + length - 1)])

    def store_shared(shard: int, records: np.ndarray) -> None:
        records = records[np.lexsort((records["content"], records["anchor"]))]
        anchors, first, times = np.unique(records["anchor"], return_index=True, return_counts=True)
        found = np.add.reduceat(records["segments"].astype(np.int64), first) if len(first) else first
        # Different segments met in one task, or in different ones.
        shared = (found > times) | (records["content"][first] != records["content"][first + times - 1])
        save_array(f"{folder}/shared-{shard}", anchors[shared])
        save_array(f"{folder}/kinds-{shard}", np.where(found[shared] > crowded, 2, 1).astype("<u1"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row_per_group(batch: pa.RecordBatch) -> pa.RecordBatch:
            none = pa.nulls(len(batch), pa.int64())
            return pa.record_batch([batch.column(0), batch.column(1), none, none, none, batch.column(2)], names=names)

        names = ["kind", "shard", "doc_id", "start", "back", "data"]
        shared, strings, size = _SharedAnchors(folder, shards), [], 0
        for batch in batches:
            docs = batch.column(0).to_numpy()
            for first, before, block in parts(batch.column(1), length):
                s = segments(block, length)
                # Of equal segments in a block the oldest is enough; the others are settled.
                order = np.lexsort((s.start, docs[first + s.row], s.content))
                _, kept = np.unique(s.content[order], return_index=True)
                s = Segments(*(c[order[kept]] for c in s))
                kinds = shared(s.anchor)
                apart, s = (Segments(*(c[kinds == kind] for c in s)) for kind in (2, 1))
                data, ends = block.data.tobytes(), s.start + s.strings + length - 1
                yield pa.record_batch(
                    [
                        pa.array(["texts"] * len(s.row), pa.string()),
                        pa.array((s.anchor % np.uint64(shards)).astype(np.int32)),
                        pa.array(docs[first + s.row]),
                        pa.array(s.start - block.starts[s.row] + before),
                        pa.array(s.back),
                        pa.array([data[a:b] for a, b in zip(s.start.tolist(), ends.tolist(), strict=True)], pa.binary()),
                    ],
                    names=names,
                )
                if len(apart.row):
                    segment, start, content = _single_strings(block.data, apart.start, apart.strings, length)
                    records, row = np.empty(len(start), _SEGMENT), apart.row[segment]
                    records["content"], records["doc"], records["strings"] = content, docs[first + row], 1
                    records["start"] = start - block.starts[row] + before
                    strings.append(records)
                    size += len(records)
                if size > _HELD_SEGMENTS:
                    yield from map(row_per_group, dealt(np.concatenate(strings))[1])
                    strings, size = [], 0
        if strings:
            yield from map(row_per_group, dealt(np.concatenate(strings))[1])

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        if key[0].as_py() != "texts":
            return settle(key, table)
        docs, starts, back = (table[c].to_numpy() for c in ("doc_id", "start", "back"))
        sizes = np.array([len(x.as_py()) for x in table["data"]])
        data = np.frombuffer(b"".join(table["data"].to_pylist()), np.uint8)
        age = np.empty(len(docs), np.int64)
        age[np.lexsort((starts + back, docs))] = np.arange(len(docs))
        columns = np.arange(width + length)
        offset = width - back  # the column of a segment's first byte
        present = (columns >= offset[:, None]) & (columns < (offset + sizes)[:, None])
        texts = np.zeros(present.shape, np.uint8)
        texts[present] = data
        row, column = np.nonzero(earlier_strings(texts, present, age, length))
        start = starts[row] + column - offset[row]
        return pa.Table.from_batches([_spans(docs[row], start, start + length)])

    anchored = rows.mapInArrow(anchor, "kind string, shard int, data binary")
    settled = staged(anchored.groupBy("kind", "shard").applyInArrow(settle, _SPANS), "settled-spans")
    edges = rows.mapInArrow(collect, "kind string, shard int, doc_id long, start long, back long, data binary")
    return settled.unionByName(edges.groupBy("kind", "shard").applyInArrow(compare, _SPANS))


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each document without the bytes that ``repeated_spans`` covers: doc_id,
    n_bytes (before), ``removed``, the maximal removed runs as (start, end) in
    order, and ``kept``, the remaining bytes, which need not be valid UTF-8.

    Strings are judged on the texts as given, not on what is left.  A null text
    is empty; documents without repeats come back whole.
    """
    spans = repeated_spans(documents, length).groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, starts, ends in zip(*(batch.column(i) for i in (1, 2, 3)), strict=True):
                data = (text.as_py() or "").encode()
                runs = [x.tolist() for x in _joined(*(np.array(s.as_py() or [], np.int64) for s in (starts, ends)))]
                sizes.append(len(data))
                removed.append([{"start": a, "end": b} for a, b in zip(*runs, strict=True)])
                kept.append(b"".join(data[a:b] for a, b in zip([0, *runs[1]], [*runs[0], len(data)], strict=True)))
            run = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(run)), pa.array(kept, pa.binary())]
            yield pa.record_batch(columns, names=["doc_id", "n_bytes", "removed", "kept"])

    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return documents.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(cut, schema)
