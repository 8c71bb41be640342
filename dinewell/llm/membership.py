"""Filters of fixed size that tell tasks which numbers a table may hold.

A table of any size becomes 2**27 bits, one for the last 27 bits of each number.
A number whose bit is not set is not in the table.  The others may be, so a
filter only saves rows: a join with the table itself must follow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27


def bits_of(table: DataFrame, number_col: str) -> np.ndarray:
    """The filter of a column of well-mixed 64-bit numbers, built by the tasks in pieces of 4 KB."""
    slot = F.pmod(F.col(number_col), F.lit(1 << BITS)) + 1
    pieces = table.groupBy(F.bitmap_bucket_number(slot).alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bits = np.zeros((1 << BITS) // 8, dtype=np.uint8)
    for row in pieces.toLocalIterator():
        part = np.frombuffer(bytes(row.bits), dtype=np.uint8)
        bits[(row.piece - 1) * len(part) :][: len(part)] = part
    return bits


def may_hold(bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Which of the numbers (unsigned 64-bit) the table may hold."""
    slot = numbers & np.uint64((1 << BITS) - 1)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
