"""A live request table from the stream of parsed hits, with bounded memory.

Hits are expected about in the order of their export, ``fetched_at``.  Copies of a
request exported until ``bound_days`` after its instant add nothing.
A hit exported later than that is late: it goes to a table of its own, for a later batch
load to merge, whether its request is live or not.  So each hit's way depends on its own
two times alone, never on where micro-batches end, and an instant in the future neither
makes another hit late nor loses one.

The live table is partitioned by month and is the only memory: a micro-batch is compared
with the live requests from its own earliest month on.  As late hits are set aside first, these
reach back by little more than the bound, however long the stream has run.
Progress is in the checkpoints under ``root``.  A repeated micro-batch replaces what it
wrote before, and the log of the late table's file sink makes it count once there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.functions.timestamps import utc_date
from hitlens.functions.urls import query_params
from hitlens.session import checkpoint
from hitlens.sources.staging import glob_exists

BOUND_DAYS = 7
DAY_MICROS = 86_400_000_000
KEY = ["request_timestamp", "resource", "endpoint"]
#: What the copy of a request is chosen by, as in ``dedup_requests``.
CHOICE = ["fetched_at", "url_path", "country", "hit_id"]
ROW = "request_timestamp timestamp, resource string, endpoint string, fetched_at timestamp, url_path string, country string, hit_id string"
COLUMNS = ["hit_id", "request_date", "request_timestamp", "resource", "endpoint", "country", "parameters", "fetched_at"]


def add_first_copies(hits: DataFrame, batch: int, path: str) -> None:
    """Adds the first copy of each request that the live table at ``path`` lacks, kept whole.

    What the same batch wrote before is not looked at and replaced.
    """
    spark = hits.sparkSession
    first = checkpoint(hits.groupBy(*KEY).agg(F.min(F.struct(*CHOICE)).alias("hit")).select(*KEY, "hit.*")
                       .withColumn("month", F.trunc(utc_date(F.col("request_timestamp")), "month")))
    since = first.agg(F.min("month").cast("string")).first()[0]  # as text: Python has no dates in a far future
    if since is None:
        return
    if glob_exists(spark, path):
        live = spark.read.schema(f"{ROW}, month date, batch long").parquet(path)
        live = live.where((F.col("month") >= F.lit(since).cast("date")) & (F.col("batch") != batch))
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"live.{c}")) for c in KEY]
        first = first.alias("new").join(live.alias("live"), same, "left_anti")
    (first.withColumn("batch", F.lit(batch)).hint("rebalance", "month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month", "batch").parquet(path))


def follow_requests(parsed: DataFrame, root: str, bound_days: int = BOUND_DAYS) -> None:
    """Takes what the stream of parsed hits holds into the tables ``live`` and ``late`` under ``root``, then stops.

    Calling it again continues where it stopped.  The bound must stay the same for one ``root``.
    """
    late = F.unix_micros("fetched_at") > F.unix_micros("request_timestamp") + bound_days * DAY_MICROS
    columns = [*KEY, *CHOICE]
    live, rest = parsed.where(~late).select(*columns), parsed.where(late).select(*columns)
    writers = {
        "live": live.writeStream.foreachBatch(lambda hits, batch: add_first_copies(hits, batch, os.path.join(root, "live"))),
        "late": rest.writeStream.format("parquet").option("path", os.path.join(root, "late")),
    }
    queries = [writer.option("checkpointLocation", os.path.join(root, "_progress", name)).trigger(availableNow=True).start()
               for name, writer in writers.items()]
    for query in queries:
        query.awaitTermination()


def read_followed(spark: SparkSession, root: str) -> DataFrame:
    """Both tables; ``target`` is ``live`` or ``late``."""
    def table(name: str) -> DataFrame:
        path = os.path.join(root, name)
        rows = spark.read.schema(ROW).parquet(path) if glob_exists(spark, path) else spark.createDataFrame([], ROW)
        return rows.withColumns({"request_date": utc_date(F.col("request_timestamp")), "parameters": query_params(F.col("url_path"))}).select(
            F.lit(name).alias("target"), *COLUMNS)

    return table("live").unionByName(table("late"))
