"""The words of many texts as flat arrays of 64-bit hashes, and hashes of word windows.

Hashes depend on the words' bytes alone, so they agree between tasks, machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_BYTE_BASE, _WORD_BASES = 0x9E3779B97F4A7C15, (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
_BYTE_VALUES = np.random.default_rng(1).integers(1, 2 ** 63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A polynomial hash of each run ``values[start:end]``, from one running sum over all values.

    Arithmetic is modulo 2**64, where an odd base has an inverse: it moves every run to the origin.
    """
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(base, len(values)), dtype=np.uint64)])
    back = _powers(pow(base, -1, 2 ** 64), len(values) + 1)
    return mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))


class FlatWords:
    """Words (runs of bytes other than ASCII white space) of ``texts``, given as UTF-8 bytes."""

    def __init__(self, texts: list[bytes]):
        self.buffer = b"\n".join(texts) + b"\n"
        raw = np.frombuffer(self.buffer, np.uint8)
        edges = np.flatnonzero(np.diff(_SPACE[raw], prepend=True))
        self.starts, self.ends = edges[::2], edges[1::2]
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        self.first = np.concatenate([[0], np.searchsorted(self.starts, text_ends)]).astype(np.int64)
        self.hashes = _run_hashes(_BYTE_VALUES[raw], self.starts, self.ends, _BYTE_BASE)

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    def windows(self, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word and text number of every run of ``size`` words inside one text.

        The third array has each window's end. With ``short``, a text of fewer words
        (but at least one) has one window of all its words.
        """
        text = np.repeat(np.arange(len(self.first) - 1), self.counts)
        at = np.arange(len(self.starts))
        last = self.first[1:][text]
        fits = at + size <= last
        if short:
            fits |= (at == self.first[:-1][text]) & (last - at < size)
        at, text = at[fits], text[fits]
        return at, text, np.minimum(at + size, self.first[1:][text])

    def window_hashes(self, starts: np.ndarray, ends: np.ndarray, which: int = 0) -> np.ndarray:
        """Hash of the words of each window; ``which`` (0 or 1) picks one of two independent hashes."""
        return _run_hashes(self.hashes, starts, ends, _WORD_BASES[which])


def short_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send texts to Python in batches of ``rows``, unless the session already departs from Spark's default.

    Texts are far longer than the values that default is made for, and each
    task holds whole batches both in the JVM and in Python.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(key) == "10000":
        spark.conf.set(key, str(rows))


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                size: int = 1_000_000) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into runs of rows with about ``size`` bytes of text; no text is cut.

    ``column`` is binary; NULL counts as empty.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = before = 0
        while start < len(ends):
            end = min(int(np.searchsorted(ends, before + size)) + 1, len(ends))
            rows = batch.slice(start, end - start)
            yield rows, [t or b"" for t in rows.column(column).to_pylist()]
            start, before = end, int(ends[end - 1])
    pa.default_memory_pool().release_unused()
