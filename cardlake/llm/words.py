"""Split whole columns of text into words with numpy, byte by byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STRETCH = 1 << 16
BASE = 0x9E3779B97F4A7C15
POWERS = np.cumprod(np.r_[np.uint64(1), np.full(STRETCH, BASE, dtype=np.uint64)])
INVERSES = np.cumprod(np.r_[np.uint64(1), np.full(STRETCH, pow(BASE, -1, 1 << 64), dtype=np.uint64)])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, a line feed after each, and where each begins; null texts are empty."""
    large = pa.large_string()
    apart = pc.binary_join_element_wise(pc.fill_null(texts.cast(large), ""), pa.scalar("", large), pa.scalar("\n", large))
    begin = np.frombuffer(apart.buffers()[1], dtype=np.int64)[apart.offset:apart.offset + len(apart) + 1]
    held = np.frombuffer(apart.buffers()[2] or b"", dtype=np.uint8)
    return held[begin[0]:begin[-1]], begin - begin[0]


def word_hashes(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A polynomial hash of the bytes of each word, from differences of running sums taken stretch by stretch."""
    found, at_start, unshift = np.zeros((3, len(start)), dtype=np.uint64)
    total, power, inverse = np.uint64(0), np.uint64(1), np.uint64(1)
    for low in range(0, len(text), STRETCH):
        part = text[low:low + STRETCH]
        before = np.r_[np.uint64(0), np.cumsum((part + np.uint8(1)) * (POWERS[:len(part)] * power))] + total
        starts = slice(*np.searchsorted(start, (low, low + len(part))))
        at_start[starts] = before[start[starts] - low]
        unshift[starts] = INVERSES[start[starts] - low] * inverse
        ends = slice(*np.searchsorted(end, (low, low + len(part))))
        found[ends] = before[end[ends] - low]
        total, power, inverse = before[-1], power * POWERS[-1], inverse * INVERSES[-1]
    return (found - at_start) * unshift


def slices(batch: pa.RecordBatch, column: int, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in parts with about ``size`` bytes of text in ``column``, or one longer text."""
    held = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // size
    cuts = np.r_[0, np.flatnonzero(np.diff(held)) + 1, batch.num_rows]
    for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if high > low:
            yield batch.slice(low, high - low)
