"""Whole-batch text handling over Arrow's UTF-8 buffers.

Texts are processed in blocks of several documents at once.  A block is the
concatenated bytes plus one offset per document; a word is a run of bytes
other than space and ``\\t`` to ``\\r``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

#: Odd, so it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Block(NamedTuple):
    first: int  # row number of the first document in its batch
    data: np.ndarray  # uint8
    starts: np.ndarray  # int64, one more than documents


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of an Arrow string array in blocks of about ``limit`` bytes;
    a null text is empty, a longer document is a block of its own."""
    texts = texts.cast(pa.large_binary()) if not pa.types.is_large_binary(texts.type) else texts
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        last = min(last, len(texts))
        yield Block(first, raw[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def word_spans(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each document's first word (one more
    entry than documents)."""
    inside = ~_SPACE[block.data]
    edge = np.empty(len(inside) + 1, bool)
    edge[:-1] = inside
    edge[-1] = False
    starts_here = edge[:-1].copy()
    starts_here[1:] &= ~inside[:-1]
    cuts = block.starts[:-1]
    cuts = cuts[cuts < len(inside)]
    starts_here[cuts] = inside[cuts]
    starts = np.flatnonzero(starts_here)
    ends_here = inside.copy()
    ends_here[:-1] &= ~inside[1:]
    lasts = block.starts[1:] - 1
    lasts = lasts[lasts >= 0]
    ends_here[lasts] = inside[lasts]
    return starts, np.flatnonzero(ends_here) + 1, np.searchsorted(starts, block.starts)


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (splitmix64's finaliser)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every ``data[start:end]``, from one running sum."""
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts])
