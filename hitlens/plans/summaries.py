"""Daily usage summaries that answer any period without reading requests again.

Distinct counts of several days can't be added up, as an endpoint used on two
of them counts once.  So each (date, resource) keeps a sketch of its distinct
endpoints and one of its countries, and a period merges the sketches of its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^12 registers: a standard error of 1.6 %, in 4 KB at most for each sketch.
SKETCH_BITS = 12


def _sketch(text: str) -> Column:
    """A sketch of distinct texts; the prefix makes the empty text count, which sketches skip."""
    return F.hll_sketch_agg(F.concat(F.lit("="), F.col(text)), F.lit(SKETCH_BITS))


def _merged_counts() -> list[Column]:
    distinct = lambda sketch: F.greatest(F.hll_sketch_estimate(F.hll_union_agg(sketch)), F.lit(1)).cast("long")
    return [F.sum("requests").alias("requests"), distinct("endpoint_sketch").alias("unique_endpoints"), distinct("country_sketch").alias("countries")]


def daily_summaries(wide_merged: DataFrame) -> DataFrame:
    """One row per (request_date, resource) of merged wide rows; rows without a date are left out."""
    return (wide_merged.filter(F.col("request_date").isNotNull()).groupBy("request_date", "resource")
            .agg(F.count(F.lit(1)).alias("requests"), _sketch("endpoint").alias("endpoint_sketch"), _sketch("country").alias("country_sketch")))


def write_daily_summaries(wide_merged: DataFrame, path: str) -> DataFrame:
    """Writes the summaries of the dates that occur in ``wide_merged`` and reads all of them back.

    Other dates stay as they are, so after new requests it is enough to pass all
    merged rows of the dates they fall on.
    """
    daily = daily_summaries(wide_merged)
    (daily.hint("rebalance", "request_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("request_date").parquet(path))
    return daily.sparkSession.read.schema(daily.schema).parquet(path).select(*daily.columns)


def period_summary(daily: DataFrame, first, last) -> DataFrame:
    """Per resource from ``first`` to ``last``, both included: requests, distinct endpoints and countries (estimates)."""
    inside = F.col("request_date").between(F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date"))
    return daily.filter(inside).groupBy("resource").agg(*_merged_counts())


def summary_history(daily: DataFrame, days: int = 7) -> DataFrame:
    """The trailing summary of every date from the first to the last: each covers that date and the ``days`` before it.

    A resource without requests in such a period has no row for it.
    """
    last = F.broadcast(daily.agg(F.max("request_date").alias("last")))
    as_of = F.explode(F.sequence("request_date", F.least(F.date_add("request_date", days), F.col("last")))).alias("as_of")
    return (daily.join(last, F.col("request_date") <= F.col("last")).select("*", as_of)
            .groupBy("resource", "as_of").agg(*_merged_counts()))
