"""Hit-level views: time windows, newest hits, export delay, FTP downloads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlens.functions.timestamps import midnight, parse_timestamp, utc_date


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def window_bounds(as_of, days: int) -> tuple[dt.date, dt.date]:
    """``[as_of - days, as_of)`` as dates."""
    end = _as_date(as_of)
    return end - dt.timedelta(days=int(days)), end


def filter_lookback_days(hits: DataFrame, as_of, days: int = 1) -> DataFrame:
    """Hits of whole UTC days from ``as_of - days`` through the day before ``as_of``.

    Adds ``event_time``; rows whose ``ts_text`` is null or invalid drop out.
    """
    start, end = window_bounds(as_of, days)
    ts = parse_timestamp(F.col("ts_text"))
    return (hits.withColumn("event_time", ts)
            .filter((F.col("event_time") >= midnight(start)) & (F.col("event_time") < midnight(end))))


def latest_hits(hits_in_window: DataFrame, n: int = 5000) -> DataFrame:
    """The ``n`` newest hits, newest first; ties by hit_id, then fetched_at, descending.

    A top-k: Spark plans ``orderBy().limit()`` as TakeOrderedAndProject, so
    each partition keeps only its own ``n`` best rows before the merge.
    """
    top = (hits_in_window
           .orderBy(F.col("event_time").desc(), F.col("hit_id").desc(), F.col("fetched_at").desc())
           .limit(int(n))
           .select("hit_id", "event_time", "url_path", "fetched_at"))
    order = Window.orderBy(F.col("event_time").desc(), F.col("hit_id").desc(),
                           F.col("fetched_at").desc())
    return top.select(F.row_number().over(order).alias("rank"), "*")


def country_default(hits: DataFrame) -> DataFrame:
    """Country of each hit: null in the store when missing, ``Unknown`` in the wide table."""
    country = F.nullif(F.col("geo.country_name"), F.lit(""))
    return hits.select("hit_id", country.alias("country"),
                       F.coalesce(country, F.lit("Unknown")).alias("wide_country"))


def export_delay(routed: DataFrame) -> DataFrame:
    """Routed hits per resource and delay in days between event and export."""
    ts = parse_timestamp(F.col("ts_text"))
    delay = F.datediff(utc_date(F.col("fetched_at")), utc_date(ts))
    return (routed.filter(ts.isNotNull())
            .groupBy("resource", delay.alias("delay_days"))
            .agg(F.count(F.lit(1)).alias("hits")))


def ftp_file_downloads(ftp_routed: DataFrame) -> DataFrame:
    """Downloads per routed FTP file and UTC month; re-exported hits count once.

    ``downloads`` counts distinct hit ids and ``countries`` distinct non-empty
    country names.  Repeats of a hit are first collapsed per
    (resource, file, month, hit) so the distinct counts aggregate small rows.
    """
    ts = parse_timestamp(F.col("ts_text"))
    d = utc_date(ts)
    base = (ftp_routed.filter(ts.isNotNull())
            .select("resource", "file_name", F.year(d).alias("year"), F.month(d).alias("month"),
                    "hit_id", F.nullif(F.col("country_name"), F.lit("")).alias("country")))
    return (base.groupBy("resource", "file_name", "year", "month")
            .agg(F.countDistinct("hit_id").alias("downloads"),
                 F.countDistinct("country").alias("countries")))
