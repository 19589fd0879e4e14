"""Exact nearest vectors by inner product over vector-approximation files.

Vectors are kept in blocks.  Beside the exact vectors a block holds one byte
per component, the cell it falls into.  A query scans the cells for an upper
bound of every score, then reads exact vectors from the highest bound down
until no bound can reach the k-th score found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quakelake.llm.staging import shuffle_partitions

BLOCK_VECTORS = 4096
_CELLS = 256


def vector_blocks(vectors: DataFrame, size: int = BLOCK_VECTORS) -> DataFrame:
    """``vectors`` (vec_id long, vector array<long>) in rows of up to ``size``
    vectors of one dimension: dim, ids, exact, and the cells' low, step and cells."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, values = batch.column(0).to_numpy(), batch.column(1)
            dims = values.value_lengths().to_numpy()
            for dim in np.unique(dims):
                rows = np.flatnonzero(dims == dim)
                exact = values.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), dim)
                for i in range(0, len(rows), size):
                    part = exact[i : i + size]
                    low = part.min(0).astype(float)
                    step = np.maximum((part.max(0) - low) / _CELLS, 1e-9)
                    cells = np.minimum((part - low) / step, _CELLS - 1).astype(np.uint8)
                    columns = [ids[rows[i : i + size]], part, low, step, cells]
                    yield pa.record_batch(
                        [pa.array([int(dim)], pa.int32()), *[pa.array([np.ascontiguousarray(c).tobytes()]) for c in columns]],
                        names=["dim", "ids", "exact", "low", "step", "cells"],
                    )

    schema = "dim int, ids binary, exact binary, low binary, step binary, cells binary"
    return vectors.select("vec_id", "vector").mapInArrow(pack, schema)


def upper_bounds(queries: np.ndarray, low: np.ndarray, step: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """For each query and vector the largest inner product its cells allow.
    Each component lies within half a step of its cell's middle."""
    middle = low + (cells + 0.5) * step
    room = np.abs(queries) @ (step * 0.5)
    bounds = queries @ middle.T + room[:, None]
    return bounds + 1e-9 * (np.abs(queries) @ np.abs(middle).max(0, initial=0) + room + 1)[:, None]


def best_of_block(query: np.ndarray, bounds: np.ndarray, ids: np.ndarray, exact: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best vectors of a block; ties go to smaller ids."""
    order = np.argsort(-bounds)
    found_ids, scores, at, read = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, 2 * k
    while at < len(order) and (len(scores) < k or bounds[order[at]] >= scores[-1]):
        rows = order[at : at + read]
        found_ids = np.concatenate([found_ids, ids[rows]])
        scores = np.concatenate([scores, exact[rows] @ query])
        best = np.lexsort((found_ids, -scores))[:k]
        found_ids, scores = found_ids[best], scores[best]
        at, read = at + read, 2 * read
    return found_ids, scores


def nearest(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, exact:
    query_id, rank (from 1), vec_id, score.  Both tables have vec_id long and
    vector array<long>.

    A query never finds rows of its own id, nor vectors of another dimension;
    with fewer than ``k`` others it gets them all.  Vectors must hold no nulls; null and
    empty ones take no part.  The vectors' blocks are dealt to many tasks, each of
    which gets a copy of the queries' blocks, and each meeting of two blocks passes on at
    most ``k`` rows a query.
    """
    queries, vectors = (table.where("size(vector) > 0") for table in (queries, vectors))
    tasks = shuffle_partitions(vectors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                dim = row["dim"]
                ids, low, step = (np.frombuffer(row[c], t) for c, t in (("ids", "i8"), ("low", "f8"), ("step", "f8")))
                exact = np.frombuffer(row["exact"], "i8").reshape(-1, dim)
                cells = np.frombuffer(row["cells"], "u1").reshape(-1, dim)
                query_ids = np.frombuffer(row["query_ids"], "i8")
                wanted = np.frombuffer(row["query_exact"], "i8").reshape(-1, dim)
                found: list[list[np.ndarray]] = [[], [], []]
                for i in range(0, len(wanted), 256):
                    bounds = upper_bounds(wanted[i : i + 256].astype(float), low, step, cells)
                    for query_id, query, bound in zip(query_ids[i : i + 256], wanted[i : i + 256], bounds, strict=True):
                        bound[ids == query_id] = -np.inf
                        near, scores = best_of_block(query, bound, ids, exact, k + int((ids == query_id).sum()))
                        other = np.flatnonzero(near != query_id)[:k]
                        for column, values in zip(found, (np.full(len(other), query_id), near[other], scores[other]), strict=True):
                            column.append(values)
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in found], names=["query_id", "vec_id", "score"])

    asked = vector_blocks(queries).select("dim", F.col("ids").alias("query_ids"), F.col("exact").alias("query_exact"))
    asked = asked.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
    dealt = vector_blocks(vectors).withColumn("task", F.pmod(F.xxhash64("ids"), F.lit(tasks)).cast("int"))
    meetings = dealt.join(asked.hint("merge"), ["dim", "task"])
    scored = meetings.mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
