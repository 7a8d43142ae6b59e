"""Writers and readers for the request store and the wide table.

The request store is a folder of Parquet tables (``resources``,
``countries``, ``endpoints``, ``requests``, ``parameters``), optionally on
top of a read-only base store.  Every attempt at a load writes its new rows
under its own ``part`` partition (requests and parameters also by
``request_date``) and then records the load, with the staged files it
consumed, in ``_loads``.  Readers only see recorded parts, so what a failed
attempt left behind is never seen and a retry starts afresh.

Loads whose hits come in any order share one part, ``ANY_ORDER``.  There a
load rewrites the dates whose requests it changes (dynamic partition
overwrite): parameters first, then requests, so a load that failed between
the two finds its requests still to be changed when it is repeated.

The wide table is Parquet partitioned by ``year`` and ``month``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from hitlens.operators.numbering import NewIds
from hitlens.operators.sizing import broadcast_if_small
from hitlens.schemas import (
    STAR_COUNTRIES,
    STAR_ENDPOINTS,
    STAR_PARAMETERS,
    STAR_REQUESTS,
    STAR_RESOURCES,
)
from hitlens.sources.staging import glob_exists
from hitlens.sources.tables import Star

STORE_TABLES = {
    "resources": STAR_RESOURCES,
    "countries": STAR_COUNTRIES,
    "endpoints": STAR_ENDPOINTS,
    "requests": STAR_REQUESTS,
    "parameters": STAR_PARAMETERS,
}
DATE_PARTITIONED = {"requests", "parameters"}
LOADS_SCHEMA = StructType([
    StructField("load_id", StringType()),
    StructField("part", StringType()),
    StructField("file_path", StringType()),
    StructField("committed_at", TimestampType()),
    StructField("next_id", LongType()),
])
ANY_ORDER = "any-order"

#: What the copy of a request was chosen by, in that order; kept where a later load may bring an earlier copy.
EXPORT = StructType([
    StructField("fetched_at", TimestampType()),
    StructField("url_path", StringType()),
    StructField("country", StringType()),
    StructField("hit_id", StringType()),
])
CHANGEABLE = StructType([*STAR_REQUESTS.fields, StructField("export", EXPORT)])


def new_load_id() -> str:
    return uuid.uuid4().hex


class RequestStore:
    """A request store at ``root``, optionally over a base ``Star``.  One load at a time may write."""

    def __init__(self, spark: SparkSession, root: str, base: Star | None = None):
        self.spark = spark
        self.root = root
        self.base = base

    def _path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _exists(self, name: str) -> bool:
        return glob_exists(self.spark, os.path.join(self._path(name), "*"))

    def loads(self) -> DataFrame:
        """Committed loads, their parts and the staged files each consumed."""
        if not self._exists("_loads"):
            return self.spark.createDataFrame([], LOADS_SCHEMA)
        return self.spark.read.schema(LOADS_SCHEMA).parquet(self._path("_loads"))

    def loaded_files(self) -> DataFrame:
        return self.loads().select("file_path").filter(F.col("file_path").isNotNull()).distinct()

    def own_table(self, name: str, schema: StructType | None = None) -> DataFrame | None:
        """Rows of committed loads for one table (None when nothing was written), with their ``part``."""
        if not self._exists(name):
            return None
        schema = StructType([*(schema or STORE_TABLES[name]).fields, StructField("part", StringType())])
        committed = F.broadcast(self.loads().select("part").distinct())
        return self.spark.read.schema(schema).parquet(self._path(name)).join(committed, "part", "left_semi")

    def table(self, name: str, without_part: str | None = None) -> DataFrame:
        """One table of the base and the committed loads."""
        schema = STORE_TABLES[name]
        found = self.spark.createDataFrame([], schema) if self.base is None else getattr(self.base, name)
        own = self.own_table(name)
        if own is None:
            return found
        if without_part is not None:
            own = own.where(F.col("part") != without_part)
        own = own.select(*schema.names)
        return own if self.base is None else found.unionByName(own)

    def star(self) -> Star:
        """The store's current tables."""
        return Star(**{n: self.table(n) for n in STORE_TABLES})

    def changeable(self, dates: DataFrame) -> DataFrame:
        """Requests of these dates that loads in any order may still change, with the ``export`` they come from."""
        own = self.own_table("requests", CHANGEABLE)
        if own is None:
            return self.spark.createDataFrame([], CHANGEABLE)
        return own.where(F.col("part") == ANY_ORDER).select(*CHANGEABLE.names).join(broadcast_if_small(dates), "request_date", "left_semi")

    def write(self, part: str, rows: dict[str, DataFrame]) -> None:
        """Writes rows under a part, in the given order of tables; of dated tables, the part's rows of the same dates are replaced."""
        for name, df in rows.items():
            schema = CHANGEABLE if name == "requests" and "export" in df.columns else STORE_TABLES[name]
            parts = ["part", "request_date"] if name in DATE_PARTITIONED else ["part"]
            (df.select(*schema.names).withColumn("part", F.lit(part)).hint("rebalance", *parts)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*parts).parquet(self._path(name)))

    def new_ids(self) -> NewIds:
        """Ids for the next load's rows, above all that the store and its base hold.

        The base's ids are read once, at the first load; then the log knows how far they go.
        """
        last = self.loads().agg(F.max("next_id")).first()[0]
        if last is not None:
            return NewIds(int(last))
        tables = [] if self.base is None else [df.select("id") for df in self.base.tables().values()]
        return NewIds(max((NewIds.above(df).first for df in tables), default=1))

    def commit(self, load_id: str, part: str, ids: NewIds, files: DataFrame | None = None) -> None:
        """Makes a part visible and records how far its ids go and, with ``files``, which staged files are done."""
        if files is None:
            files = self.spark.createDataFrame([(None,)], "file_path string")
        marks = files.select("file_path").distinct().select(
            F.lit(load_id).alias("load_id"), F.lit(part).alias("part"), "file_path", F.current_timestamp().alias("committed_at"), F.lit(ids.next).cast("long").alias("next_id"))
        marks.coalesce(1).write.mode("append").parquet(self._path("_loads"))


def write_requests(requests: DataFrame, path: str) -> DataFrame:
    """Appends canonical requests partitioned by ``request_date`` and reads them back.

    The rebalance hint clusters rows by date before the write (adaptive
    execution splits a hot date and merges small ones), so each date gets a
    few well-sized files instead of one per task.

    Appending adds files only; existing partitions are never rewritten.  A
    filter on ``request_date`` of the result reads only matching partitions.
    """
    (requests.hint("rebalance", "request_date")
     .write.mode("append").partitionBy("request_date").parquet(path))
    return requests.sparkSession.read.schema(requests.schema).parquet(path)


def write_wide(wide: DataFrame, path: str, mode: str = "append") -> DataFrame:
    """Writes wide rows partitioned by ``year`` and ``month`` and reads them back.

    Rows are sorted by resource and endpoint within each file so Parquet
    min/max statistics let resource and endpoint filters skip row groups.
    """
    out = wide
    if "year" not in out.columns:
        out = out.withColumn("year", F.year("request_date")).withColumn("month", F.month("request_date"))
    (out.hint("rebalance", "year", "month")
     .sortWithinPartitions("year", "month", "resource", "endpoint")
     .write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month").parquet(path))
    return wide.sparkSession.read.schema(out.schema).parquet(path)
