"""Top-k rows per group without sorting a whole group in one task.

A window partitioned by the group alone puts every row of a hot group in
one task.  Here rows are first ranked within (group, hash bucket of a
spread column), only the best ``k`` of each bucket survive, and the final
rank runs over at most ``k * buckets`` rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, spread: str,
                    buckets: int = DEFAULT_BUCKETS, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k per ``group`` by ``order`` (which must be a total order)."""
    bucket = F.pmod(F.xxhash64(F.col(spread)), F.lit(buckets))
    first = Window.partitionBy(*group, "_bucket").orderBy(*order)
    narrowed = (df.withColumn("_bucket", bucket)
                .withColumn("_r", F.row_number().over(first))
                .filter(F.col("_r") <= int(k))
                .drop("_r", "_bucket"))
    final = Window.partitionBy(*group).orderBy(*order)
    return narrowed.withColumn(rank_col, F.row_number().over(final)).filter(F.col(rank_col) <= int(k))
