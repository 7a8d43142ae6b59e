"""The current wide table: a Parquet folder partitioned by the month of the request's instant.

Copies of one event share the instant, so they always meet in one partition.  A sync reads
only the months that get new rows, merges them and overwrites these partitions; the merged
rows are checkpointed first, so the write can be repeated.  Readers take the folder as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from hitlens.operators import wide
from hitlens.schemas import WIDE_REQUESTS
from hitlens.session import checkpoint
from hitlens.sources.staging import glob_exists

PARTITION = "instant_month"


def with_month(rows: DataFrame) -> DataFrame:
    """The wide columns and ``instant_month``: year * 100 + month, or 0 without an instant."""
    month = F.year("request_timestamp") * 100 + F.month("request_timestamp")
    return rows.select(*wide.WIDE_COLUMNS, F.coalesce(month, F.lit(0)).cast("int").alias(PARTITION))


class WideTable:
    """The wide table at ``path``.  One sync at a time may write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self, months: list[int] | None = None) -> DataFrame:
        """The rows of the given months of the instant (year * 100 + month), or of all; only their files are read."""
        schema = StructType([*WIDE_REQUESTS.fields, StructField(PARTITION, IntegerType())])
        if not glob_exists(self.spark, f"{self.path}/{PARTITION}=*"):
            return self.spark.createDataFrame([], WIDE_REQUESTS)
        rows = self.spark.read.schema(schema).parquet(self.path)
        return (rows if months is None else rows.where(F.col(PARTITION).isin(months))).select(*wide.WIDE_COLUMNS)

    def overwrite(self, rows: DataFrame) -> None:
        """Replaces the months that occur in ``rows``; sorted files let resource and endpoint filters skip row groups."""
        (with_month(rows).hint("rebalance", PARTITION).sortWithinPartitions(PARTITION, "resource", "endpoint")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION).parquet(self.path))

    def merge(self, new_rows: DataFrame) -> list[int]:
        """Merges new rows into the table, the latest copy of an event winning; returns the months it rewrote."""
        new_rows = checkpoint(new_rows.select(*wide.WIDE_COLUMNS))
        months = [r[PARTITION] for r in with_month(new_rows).select(PARTITION).distinct().sort(PARTITION).collect()]  # calendar months
        if months:
            self.overwrite(checkpoint(wide.dedup_wide_latest(self.read(months).unionByName(new_rows))))
        return months
