"""From routed hits to parsed, validated and de-duplicated requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.functions.timestamps import parse_timestamp, utc_date
from hitlens.functions.urls import endpoint_base, query_params

REQUEST_KEY = ["request_date", "request_timestamp", "endpoint", "resource"]

PARSED_COLUMNS = ["source", "hit_id", "resource", "request_timestamp", "request_date",
                  "endpoint", "url_path", "country", "parameters", "fetched_at"]


def with_validation(routed: DataFrame) -> DataFrame:
    """Adds ``event_time`` plus ``status`` (ok/rejected) and ``reason``.

    A missing (null or empty) ``ts_text`` is ``missing_timestamp``; text that
    does not parse as an ISO-8601 instant is ``bad_timestamp``.  Null geo,
    null url_path or long names are not rejections.
    """
    ts = parse_timestamp(F.col("ts_text"))
    reason = (F.when(F.col("ts_text").isNull() | (F.col("ts_text") == ""), "missing_timestamp")
              .when(ts.isNull(), "bad_timestamp"))
    return (routed.withColumn("event_time", ts)
            .withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), "ok").otherwise("rejected")))


def split_valid(routed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, rejected) halves of the routed hits; one bad hit never sinks its file."""
    checked = with_validation(routed)
    return (checked.filter(F.col("status") == "ok"),
            checked.filter(F.col("status") == "rejected"))


def write_quarantine(checked: DataFrame, path: str, batch_id: str) -> None:
    """Writes the rejected rows of ``with_validation`` output under ``path/batch_id=...``.

    Re-running a batch replaces only that batch's partition.
    """
    cols = [c for c in ("file_path", "source", "hit_id", "resource", "ts_text", "fetched_at", "reason")
            if c in checked.columns]
    (checked.filter(F.col("status") == "rejected").select(*cols)
     .withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def reject_report(routed: DataFrame) -> DataFrame:
    """One row per routed hit with its status and rejection reason."""
    return with_validation(routed).select("source", "hit_id", "resource", "ts_text", "status", "reason")


def parse_requests(routed: DataFrame, ftp_file_name_fallback: bool = False) -> DataFrame:
    """Routed hits with a valid timestamp as parsed requests.

    ``url_path`` null becomes ``''`` (FTP hits are parsed from url_path, not
    from file_name, unless ``ftp_file_name_fallback`` is set, in which case an
    FTP hit without url_path is parsed from its file name); endpoint is the
    path before ``?``; parameters the decoded query; the date is the
    instant's UTC date; an empty country is null.
    """
    path = F.col("url_path")
    if ftp_file_name_fallback:
        path = F.when((F.col("source") == "ftp") & path.isNull(), F.col("file_name")).otherwise(path)
    url = F.coalesce(path, F.lit(""))
    ts = parse_timestamp(F.col("ts_text"))
    return (routed.withColumn("request_timestamp", ts)
            .filter(F.col("request_timestamp").isNotNull())
            .select(
                "source", "hit_id", "resource", "request_timestamp",
                utc_date(F.col("request_timestamp")).alias("request_date"),
                endpoint_base(url).alias("endpoint"),
                url.alias("url_path"),
                F.nullif(F.col("country_name"), F.lit("")).alias("country"),
                query_params(url).alias("parameters"),
                "fetched_at",
            ))


def dedup_requests(parsed: DataFrame) -> DataFrame:
    """One request per natural key (date, instant, endpoint, resource).

    Country and parameters are not part of the key.  The survivor is the first
    row by ``fetched_at``, ``url_path``, ``country`` (nulls first) and
    ``hit_id``; its country and parameters are kept together.  ``parsed`` may come
    without ``hit_id``, which only tells apart rows that are otherwise equal.  Implemented as
    an aggregate (``min_by``) so hot keys are combined map-side before the
    shuffle instead of being sorted whole in one task.  Parameters are a
    function of the survivor's ``url_path``, so they are decoded after the
    aggregate, for survivors only, and never travel through the shuffle.
    """
    order = ["fetched_at", "url_path", "country", *(c for c in ["hit_id"] if c in parsed.columns)]
    return (parsed.groupBy(*REQUEST_KEY)
            .agg(F.min_by(F.struct(*order), F.struct(*order)).alias("_w"))
            .select("request_date", "request_timestamp", "resource", "endpoint",
                    "_w.url_path", "_w.country", query_params(F.col("_w.url_path")).alias("parameters"),
                    *(f"_w.{c}" for c in order if c == "hit_id"), "_w.fetched_at"))
