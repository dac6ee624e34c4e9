"""Whole text columns as byte buffers: word spans and 64-bit hashes without a Python loop per word.

Arrow keeps the texts of a batch back to back in one UTF-8 buffer. The white space that separates words
(space and bytes 9 to 13) is ASCII, so words can be found on the bytes, and a polynomial hash from prefix sums
gives the hash of any span in constant time. Batches are cut into chunks of a few megabytes of whole texts, which
bounds a task's memory; a text longer than a chunk forms its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21
#: For work that makes several 64-bit numbers of every byte.
SMALL_CHUNK_BYTES = 1 << 19
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


class Texts:
    """The texts of some rows: ``data`` holds their bytes, text i is ``data[offsets[i]:offsets[i + 1]]``; null is empty."""

    def __init__(self, rows: pa.RecordBatch, column: str = "text"):
        self.rows = rows
        values = pc.fill_null(rows.column(column).cast(pa.large_binary()), b"")
        offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
        buffer = values.buffers()[2]
        data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
        self.data = data[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_chunks(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Every row of the batches once, in order, in chunks of whole texts of about ``max_bytes``."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(lengths)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield Texts(batch.slice(start, stop - start), column)
            start = stop
        pa.default_memory_pool().release_unused()  # a worker may wait long for its next task


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the range of words of each text (text i has words first[i] to first[i + 1])."""
    inside = ~IS_SPACE[data]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | breaks[:-1]))
    ends = np.flatnonzero(inside & (~after | breaks[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class SpanHasher:
    """64-bit hashes of spans of a buffer; equal bytes have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        size = (len(data) // CHUNK_BYTES + 1) * CHUNK_BYTES
        powers, self.inverse = _powers(size + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])
