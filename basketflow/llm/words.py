"""Whole columns of text as numpy arrays of word hashes, for functions that run on Arrow batches.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and carriage
return.  Hashes of words and of word ranges are differences of one running sum, so any n-gram of
any text costs the same few array operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BYTE_BASE))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, size: int) -> np.ndarray:
    """base ** 0 .. base ** (size - 1), modulo 2 ** 64."""
    return _powers(base, max(1 << 16, 1 << int(size).bit_length()))[:size]


class RangeHash:
    """Hashes of ranges of a sequence of 64-bit values, each from two terms of a running sum."""

    def __init__(self, values: np.ndarray, base: int):
        self.inverse = powers(pow(base, -1, 1 << 64), len(values) + 1)
        self.total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(base, len(values)), out=self.total[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each text begins, with the end of the last one.  Null texts are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[bounds[0]:bounds[-1]] if held is not None and held.size else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


class Words:
    """The words of a column of texts.

    start, end: byte positions in ``data``; first: index of each text's first word, with the
    number of words at its end; bounds: byte positions of the texts.  Null texts have no words.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray = WHITE_SPACE):
        self.data, self.bounds = text_bytes(texts)
        gap = separators[self.data]
        before, after = np.ones(len(gap), bool), np.ones(len(gap), bool)
        before[1:], after[:-1] = gap[:-1], gap[1:]
        filled = self.bounds[:-1] < self.bounds[1:]
        before[self.bounds[:-1][filled]] = True
        after[self.bounds[1:][filled] - 1] = True
        self.start = np.flatnonzero(~gap & before)
        self.end = np.flatnonzero(~gap & after) + 1
        self.first = np.searchsorted(self.start, self.bounds)

    def range_hash(self, lower: bool = False) -> RangeHash:
        """Hashes of byte ranges; ``lower``: with A-Z as a-z."""
        values = BYTE_VALUES[LOWER] if lower else BYTE_VALUES
        return RangeHash(values[self.data], BYTE_BASE)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """One 64-bit hash for each word."""
        return self.range_hash(lower).of(self.start, self.end)


def by_bytes(batches: Iterator[pa.RecordBatch], column: str, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``most`` bytes of text each; a longer text has its own."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(sizes):
            upto = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + most, "right")))
            yield batch.slice(at, upto - at)
            at = upto


def per_text(reduce: np.ufunc, values: np.ndarray, first: np.ndarray, empty: float) -> np.ndarray:
    """``reduce`` over the values of each text, along the first axis; ``empty`` where it has none."""
    out = np.full((len(first) - 1, *values.shape[1:]), empty, values.dtype)
    filled = np.flatnonzero(first[:-1] < first[1:])
    if len(filled):
        out[filled] = reduce.reduceat(values, first[:-1][filled], axis=0)
    return out


def add_to_rows(rows: DataFrame, text: Column | str, added: dict[str, str], compute: Callable[[pa.RecordBatch], list[pa.Array]],
                drop: tuple[str, ...] = (), **inputs: Column) -> DataFrame:
    """The rows with the columns ``added`` (names and types), which ``compute`` makes from batches of about a megabyte.

    A batch has the column ``text`` and those of ``inputs``.  All other columns stay, whatever their names are, but for
    those in ``drop`` and those with the name of a new one.
    """
    names = [c for c in rows.columns if c not in added and c not in drop]
    others = [F.col("`" + c.replace("`", "``") + "`").alias(f"_{i}") for i, c in enumerate(names)]
    text = F.col(text) if isinstance(text, str) else text
    held = rows.select(*others, text.alias("text"), *(column.alias(k) for k, column in inputs.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            columns = [*(batch.column(f"_{i}") for i in range(len(names))), *compute(batch)]
            yield pa.RecordBatch.from_arrays(columns, [f"_{i}" for i in range(len(columns))])
    types = [*(held.schema[f"_{i}"].dataType.simpleString() for i in range(len(names))), *added.values()]
    return held.mapInArrow(run, ", ".join(f"_{i} {t}" for i, t in enumerate(types))).toDF(*names, *added)
