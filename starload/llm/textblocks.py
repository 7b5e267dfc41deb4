"""Texts of many rows as one byte array, so that words, lines and n-grams are found with numpy.

Tasks receive Arrow batches. ``blocks`` cuts a batch into runs of rows of a few megabytes and
``TextBlock`` finds words on the UTF-8 bytes: every separator used here is an ASCII character, so byte
classes and character classes agree. A NULL text counts as an empty one.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BLOCK_BYTES = (1 << 20) - 1
BLOCK_ROWS = 1 << 13
#: Spark's limit on the bytes of one Arrow batch; an executor and its workers hold several copies of each.
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"

_ALL = np.arange(256)
#: Words are what stands between blanks (space, tab, newline, vertical tab, form feed, return).
NOT_BLANK = ~np.isin(_ALL, [0x20, *range(0x09, 0x0E)])
#: Words are runs of digits, a-z and any non-ASCII characters; upper case must be lowered first.
ALPHANUMERIC = ((_ALL >= 0x30) & (_ALL <= 0x39)) | ((_ALL >= 0x61) & (_ALL <= 0x7A)) | (_ALL >= 0x80)
_LOWER = np.where((_ALL >= 0x41) & (_ALL <= 0x5A), _ALL + 32, _ALL).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15 | 5  # odd and 5 mod 8, so that its powers have the longest period
_BYTE_CODES = np.random.default_rng(20181101).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for 2**bits positions."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        p = np.full(1 << bits, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


@contextmanager
def small_batches(spark: SparkSession, size: int = 4 << 20) -> Iterator[None]:
    """Jobs that start inside pass texts to Python in batches of about ``size`` bytes instead of 10,000 rows."""
    before = spark.conf.get(BATCH_LIMIT)
    spark.conf.set(BATCH_LIMIT, str(size))
    try:
        yield
    finally:
        spark.conf.set(BATCH_LIMIT, before)


def release_memory() -> None:
    """Give freed memory back to the system: idle workers stay beside the executor for later tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


class TextBlock:
    """UTF-8 bytes ``data`` of consecutive texts; text i is ``data[ptr[i]:ptr[i + 1]]``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, lower: bool = False):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        ptr = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
        self.data = raw[ptr[0] : ptr[-1]]
        self.ptr = ptr - ptr[0]
        if lower:
            self.data = _LOWER[self.data]
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.ptr) - 1

    def count(self, flags: np.ndarray) -> np.ndarray:
        """For each text, how many of its bytes are flagged."""
        at = np.flatnonzero(flags)
        return np.diff(np.searchsorted(at, self.ptr))

    def words(self, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of words (runs of bytes of that kind), and where each text's words begin."""
        inside = kind[self.data]
        edge = np.empty(len(inside) + 1, bool)
        edge[0], edge[-1] = inside[:1].any(), inside[-1:].any()
        np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
        cuts = self.ptr[1:-1]
        cuts = np.unique(cuts[(cuts > 0) & (cuts < len(inside))])
        cuts = cuts[inside[cuts] & inside[cuts - 1]]  # a word on either side of the border of two texts
        edges = np.flatnonzero(edge)
        if len(cuts):
            edges = np.sort(np.concatenate([edges, cuts, cuts]), kind="stable")
        starts, ends = edges[0::2], edges[1::2]
        return starts, ends, np.searchsorted(starts, self.ptr)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges; equal bytes have equal hashes in every block."""
        powers, inverse = _powers(max(20, int(len(self.data)).bit_length()))
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_CODES[self.data] * powers[: len(self.data)], out=self._sums[1:])
        h = (self._sums[ends] - self._sums[starts]) * inverse[starts]
        return mix(h + (ends - starts).astype(np.uint64))


def owners(ptr: np.ndarray) -> np.ndarray:
    """The index of the text that each item belongs to, from where each text's items begin."""
    return np.repeat(np.arange(len(ptr) - 1), np.diff(ptr))


def ngrams(words: np.ndarray, ptr: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of n consecutive words of one text, and the index of each one's first word."""
    own = owners(ptr)
    if len(words) < n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    first = np.flatnonzero(own[: len(own) - n + 1] == own[n - 1 :])
    h = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        h = h * np.uint64(_BASE) + words[k : len(words) - n + 1 + k]
    return mix(h[first]), first


def blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", lower: bool = False, size: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """Cut batches into runs of rows of about ``size`` bytes of text; a longer text is a run of its own."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        total, at = np.cumsum(lengths), 0
        while at < len(lengths):
            done = total[at - 1] if at else 0
            end = max(at + 1, min(at + BLOCK_ROWS, int(np.searchsorted(total, done + size, "right"))))
            part = batch.slice(at, end - at)
            yield part, TextBlock(part.column(column), lower)
            at = end
    release_memory()


def list_array(values: np.ndarray, ptr: np.ndarray) -> pa.ListArray:
    """A column of arrays: row i holds ``values[ptr[i]:ptr[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(ptr.astype(np.int32)), pa.array(values))
