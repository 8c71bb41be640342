"""Texts of an Arrow column as flat byte arrays, and their words as numbers.

The operators that work on words read whole batches at once: the bytes of all
texts lie in one array, and each word becomes one 64-bit hash.  Two different
words share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

SLICE_BYTES = 1 << 20

_seeds = np.random.default_rng(20_011)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SYMBOL = _seeds.integers(1, 1 << 63, 256, dtype=np.uint64)
_SYMBOL[65:91] = _SYMBOL[97:123]  # A-Z count as a-z
_SYMBOL[_IS_SPACE] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = values ^ (values >> np.uint64(32))
    values = values * _MIX
    return values ^ (values >> np.uint64(29))


def powers(count: int, base: np.uint64 = _BASE) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2**64."""
    factors = np.full(count, base, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``limit`` bytes.

    Yields the row number of the first text, the UTF-8 bytes of the run and the
    offsets of its texts in them (one more than there are texts).  A null text
    is empty.  A text longer than ``limit`` makes a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    rows = len(column)
    if not rows:
        return
    _, places, content = column.buffers()
    offsets = np.frombuffer(places, dtype=np.int64)[column.offset : column.offset + rows + 1]
    data = np.frombuffer(content, dtype=np.uint8) if content else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, rows)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash the words of the texts in one run of bytes.

    A word is a longest piece without ASCII white space; A-Z count as a-z.
    Returns the hashes in text order and the offsets of each text's words.
    """
    size = len(data)
    opens = np.ones(size + 1, dtype=bool)
    space = _IS_SPACE[data]
    opens[1:size] = space[:-1]
    opens[offsets] = True
    begin = np.flatnonzero(opens[:-1] & ~space)
    if not len(begin):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    lengths = np.diff(begin, append=size)
    place = np.arange(begin[0], size) - np.repeat(begin, lengths)
    codes = _SYMBOL[data[begin[0] :]] * powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(codes, begin - begin[0])), np.searchsorted(begin, offsets)


def short_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Have Spark send at most so many texts at once to a Python task, as some are very long."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(key, str(min(rows, int(spark.conf.get(key))) if int(spark.conf.get(key)) > 0 else rows))


def rows_kept(docs: DataFrame, text_col: str, start: Callable[[], Callable[[np.ndarray, np.ndarray], np.ndarray]]) -> DataFrame:
    """The rows of ``docs`` whose texts pass a test, with all columns and in one pass.

    Each task calls ``start`` once; what it returns takes a run of texts from
    :func:`text_slices` and tells for each text whether its row stays.
    """
    column = docs.columns.index(text_col)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = start()
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(column)):
                yield batch.slice(first, len(offsets) - 1).filter(pa.array(test(data, offsets)))

    return docs.mapInArrow(chosen, docs.schema)
