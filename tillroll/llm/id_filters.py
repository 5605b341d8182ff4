"""Filters of one fixed size that tasks use to leave out rows before a shuffle.

A filter has a bit for the lower part of every value that it was made of. It lets
all of those values pass, and some others: the more, the fuller it is. A join
after it must decide.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a filter, 2 MB in all.
BITS = 1 << 24
ROW_BYTES = 4096


def make_filter(values: DataFrame, column: str) -> np.ndarray:
    """The filter of a column of longs, put together in Spark and collected as at most ``BITS`` bits."""
    place: Column = F.col(column).bitwiseAND(F.lit(BITS - 1)) + 1
    rows = values.select(F.bitmap_bucket_number(place).alias("row"), F.bitmap_bit_position(place).alias("bit")).groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits"))
    out = np.zeros((BITS // 8 // ROW_BYTES, ROW_BYTES), np.uint8)
    for r in rows.collect():
        out[r.row - 1] = np.frombuffer(bytes(r.bits), np.uint8)
    return out.ravel()


def passes(made: np.ndarray, values: np.ndarray) -> np.ndarray:
    """True for each value that the filter lets pass, false only for values that it wasn't made of."""
    place = values & (BITS - 1)
    return (made[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
