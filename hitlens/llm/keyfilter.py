"""A membership filter of fixed size for 64-bit keys.

The filter is a bitmap that Spark aggregates from the keys; its size never
depends on how many keys there are, so it can go to every task.  It answers
"surely absent" or "maybe present": rows that it lets pass still have to be
joined exactly.  Once the bitmap is crowded it lets more rows pass, which costs
time but never changes a result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_LOG2 = 26
PAGE_BITS = 1 << 15


def build(keys: DataFrame, column: str, bits_log2: int = BITS_LOG2) -> np.ndarray:
    """The bitmap (``2**bits_log2`` bits as bytes) of the non-null long keys in ``column``."""
    bit = F.col(column).bitwiseAND(F.lit((1 << bits_log2) - 1))
    pages = (
        keys.where(F.col(column).isNotNull())
        .select(bit.alias("bit"))
        .groupBy(F.shiftright("bit", 15).alias("page"))
        .agg(F.bitmap_construct_agg(F.col("bit").bitwiseAND(F.lit(PAGE_BITS - 1))).alias("bits"))
    )
    bitmap = np.zeros(((1 << bits_log2) // PAGE_BITS, PAGE_BITS // 8), np.uint8)
    for row in pages.collect():
        bitmap[row.page] = np.frombuffer(row.bits, np.uint8)
    return bitmap.reshape(-1)


def maybe_present(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each unsigned 64-bit key whether it may be in the filter."""
    bit = keys & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1
