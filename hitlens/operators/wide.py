"""The wide reporting table: building rows, derived columns and the duplicate merge.

Wide rows are ``(request_date, request_timestamp, resource, endpoint, country,
parameters JSON, synced_at)``.  Rows can arrive twice (a later sync, a file
load that kept the query string in the endpoint), so readers work on the
merged view: one row per event fingerprint, the latest insert winning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.functions.fingerprint import event_id, fingerprint_columns
from hitlens.functions.params import params_json
from hitlens.functions.paths import ontology_id
from hitlens.functions.timestamps import to_millis, utc_date
from hitlens.functions.urls import endpoint_base

WIDE_COLUMNS = ["request_date", "request_timestamp", "resource", "endpoint", "country",
                "parameters", "synced_at"]
UNKNOWN_COUNTRY = "Unknown"


def with_year_month(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("request_date")).withColumn("month", F.month("request_date"))


def wide_from_files(parsed: DataFrame, synced_at=None, keep_query: bool = True) -> DataFrame:
    """Parsed requests straight to wide rows, keeping the query string in ``endpoint``.

    The instant is truncated to milliseconds, an unknown country becomes
    ``Unknown`` and parameters become sorted JSON.  With ``keep_query=False``
    the endpoint is the path without query, as rows copied from the store
    have it (the fingerprint ignores the query either way).
    """
    ts = to_millis(F.col("request_timestamp"))
    endpoint = F.coalesce(F.col("url_path"), F.lit(""))
    if not keep_query:
        endpoint = endpoint_base(endpoint)
    out = parsed.select(
        utc_date(ts).alias("request_date"),
        ts.alias("request_timestamp"),
        "resource",
        endpoint.alias("endpoint"),
        F.coalesce(F.nullif(F.col("country"), F.lit("")), F.lit(UNKNOWN_COUNTRY)).alias("country"),
        params_json(F.col("parameters")).alias("parameters"),
    )
    if synced_at is not None:
        out = out.withColumn("synced_at", F.to_timestamp(F.lit(str(synced_at))))
    return out


def store_to_wide(denormalized: DataFrame, synced_at) -> DataFrame:
    """Denormalised store requests as wide rows (path without query, ``Unknown`` country)."""
    ts = to_millis(F.col("request_timestamp"))
    return denormalized.select(
        "request_date",
        ts.alias("request_timestamp"),
        "resource",
        F.coalesce("endpoint", F.lit("")).alias("endpoint"),
        F.coalesce(F.nullif(F.col("country"), F.lit("")), F.lit(UNKNOWN_COUNTRY)).alias("country"),
        params_json(F.col("parameters")).alias("parameters"),
        F.to_timestamp(F.lit(str(synced_at))).alias("synced_at"),
    )


def with_derived_columns(wide: DataFrame) -> DataFrame:
    """Adds ``endpoint_base``, ``ontology_id``, ``event_id``, ``year`` and ``month``."""
    return (wide.withColumn("endpoint_base", endpoint_base(F.col("endpoint")))
            .withColumn("ontology_id", ontology_id(F.col("resource"), F.col("endpoint")))
            .withColumn("event_id", event_id())
            .transform(with_year_month))


def dedup_wide_latest(wide: DataFrame) -> DataFrame:
    """One row per event fingerprint: the whole row with the latest ``synced_at``.

    Ties go to the larger endpoint, then country, then parameters text, then
    the later request date (so the survivor never depends on row order).  The
    grouping uses the fingerprint's real columns (base endpoint, canonical
    parameter JSON, resource, instant), never a hash, so two events cannot
    merge by a collision.  ``max_by`` aggregates partially on the map side,
    which keeps a hot fingerprint from landing whole in one task.
    """
    order = F.struct("synced_at", "endpoint", "country", "parameters", "request_date")
    payload = F.struct(*WIDE_COLUMNS)
    merged = (wide.select(*WIDE_COLUMNS, *fingerprint_columns())
              .groupBy("fp_resource", "fp_endpoint", "fp_parameters", "fp_timestamp")
              .agg(F.max_by(payload, order).alias("_w"))
              .select("_w.*"))
    return with_year_month(merged)
