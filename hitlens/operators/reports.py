"""Usage reports over the request store and the merged wide table.

Every report aggregates on keys before it joins names (the joins then see
one row per group, not per request) and ranks only after aggregating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlens.functions.params import json_param, string_param_entries
from hitlens.functions.paths import ontology_id
from hitlens.functions.timestamps import days_before
from hitlens.operators.sizing import broadcast_if_small
from hitlens.operators.topk import top_k_per_group
from hitlens.session import checkpoint
from hitlens.sources.tables import Star


def _names(df: DataFrame, key: str, name: str) -> DataFrame:
    return broadcast_if_small(df.select(F.col("id").alias(key), F.col("name").alias(name)))


# ------------------------------------------------------------ store reports


def daily_request_stats(star: Star) -> DataFrame:
    """Requests per (date, resource, endpoint path, country); null country is a group."""
    counts = (star.requests.groupBy("request_date", "resource_id", "endpoint_id", "country_id")
              .agg(F.count(F.lit(1)).alias("request_count")))
    eps = star.endpoints.select(F.col("id").alias("endpoint_id"), F.col("path").alias("endpoint_path"))
    out = (counts.join(_names(star.resources, "resource_id", "resource_name"), "resource_id")
           .join(eps, "endpoint_id")
           .join(_names(star.countries, "country_id", "country_name"), "country_id", "left"))
    return (out.groupBy("request_date", "resource_name", "endpoint_path", "country_name")
            .agg(F.sum("request_count").cast("long").alias("request_count")))


def monthly_resource_usage(star: Star) -> DataFrame:
    """Per resource and month: requests, distinct endpoints, distinct known countries."""
    req = star.requests.select("resource_id", F.year("request_date").alias("year"),
                               F.month("request_date").alias("month"), "endpoint_id", "country_id")
    agg = (req.groupBy("resource_id", "year", "month")
           .agg(F.count(F.lit(1)).alias("requests"),
                F.countDistinct("endpoint_id").alias("endpoints"),
                F.countDistinct("country_id").alias("countries")))
    return (agg.join(_names(star.resources, "resource_id", "resource"), "resource_id")
            .select("resource", "year", "month", "requests", "endpoints", "countries"))


def endpoint_trend(star: Star) -> DataFrame:
    """Requests per endpoint and week (from Monday) with the change from the week before.

    A week without requests after one with some has a row too, so losses show, up to
    the store's last week.  In the store's first week the change is unknown (null).
    """
    bounds = star.requests.agg(F.min("request_date").alias("first"), F.max("request_date").alias("last")).select(
        F.trunc("first", "week").alias("first"), F.trunc("last", "week").alias("last")).first()
    weekly = (star.requests.groupBy("resource_id", "endpoint_id", F.trunc("request_date", "week").alias("week"))
              .agg(F.count(F.lit(1)).alias("n")))
    # each week's count is also the "before" of the next one
    sides = weekly.select("resource_id", "endpoint_id", F.explode(F.array(
        F.struct(F.col("week").alias("week_start"), F.col("n").alias("requests"), F.lit(0).cast("long").alias("before")),
        F.struct(F.date_add("week", 7).alias("week_start"), F.lit(0).cast("long").alias("requests"), F.col("n").alias("before")))).alias("s"))
    trend = (sides.groupBy("resource_id", "endpoint_id", "s.week_start")
             .agg(F.sum("s.requests").alias("requests"), F.sum("s.before").alias("before"))
             .filter(F.col("week_start") <= F.lit(bounds["last"])))
    return (trend.join(_names(star.resources, "resource_id", "resource"), "resource_id")
            .join(star.endpoints.select(F.col("id").alias("endpoint_id"), F.col("path").alias("endpoint")), "endpoint_id")
            .select("resource", "endpoint", "week_start", "requests",
                    F.when(F.col("week_start") > F.lit(bounds["first"]), F.col("requests") - F.col("before")).alias("change")))


def resource_stats(star: Star, k: int = 10) -> DataFrame:
    """Per resource: totals, distinct endpoints and its top ``k`` endpoints by requests.

    Counts per (resource, endpoint) are aggregated first; the top ``k`` are
    picked in two stages so a resource with very many endpoints is not
    ranked in one task, and the totals come from a separate aggregate.
    """
    per_ep = star.requests.groupBy("resource_id", "endpoint_id").agg(F.count(F.lit(1)).alias("endpoint_requests"))
    eps = star.endpoints.select(F.col("id").alias("endpoint_id"), F.col("path").alias("endpoint"))
    named = (per_ep.join(eps, "endpoint_id")
             .join(_names(star.resources, "resource_id", "resource"), "resource_id")
             .groupBy("resource", "endpoint").agg(F.sum("endpoint_requests").cast("long").alias("endpoint_requests")))
    totals = named.groupBy("resource").agg(F.sum("endpoint_requests").cast("long").alias("total_requests"),
                                           F.count(F.lit(1)).cast("long").alias("distinct_endpoints"))
    top = top_k_per_group(named, ["resource"], [F.col("endpoint_requests").desc(), F.col("endpoint").asc()],
                          k, "endpoint")
    return top.join(totals, "resource").select(
        "resource", "rank", "endpoint", "endpoint_requests", "total_requests", "distinct_endpoints")


def parameter_stats(parameters: DataFrame, k: int = 10) -> DataFrame:
    """Per parameter name: occurrences and the top ``k`` values (nulls first among ties)."""
    per_value = parameters.groupBy("param_name", F.col("param_value").alias("value")).agg(
        F.count(F.lit(1)).alias("value_count"))
    totals = per_value.groupBy("param_name").agg(F.sum("value_count").cast("long").alias("occurrences"))
    top = top_k_per_group(per_value, ["param_name"],
                          [F.col("value_count").desc(), F.col("value").asc_nulls_first()], k, "value")
    return top.join(totals, "param_name").select("param_name", "rank", "value", "value_count", "occurrences")


def hourly_request_profile(star: Star, start_date=None, end_date=None) -> DataFrame:
    """Requests per resource and UTC hour of day (0-23), for when each application is used.

    Counted per (resource key, hour) first; names are joined to 24 rows per
    resource at most.
    """
    req = star.requests
    if start_date is not None:
        req = req.filter(F.col("request_date") >= F.to_date(F.lit(str(start_date))))
    if end_date is not None:
        req = req.filter(F.col("request_date") <= F.to_date(F.lit(str(end_date))))
    counts = req.groupBy("resource_id", F.hour("request_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"))
    return (counts.join(_names(star.resources, "resource_id", "resource"), "resource_id")
            .select("resource", "hour", "requests"))


def table_extent(requests: DataFrame) -> DataFrame:
    """Row count and first/last request instant (0 and nulls when empty)."""
    return requests.agg(F.count(F.lit(1)).cast("long").alias("rows"),
                        F.min("request_timestamp").alias("first_ts"),
                        F.max("request_timestamp").alias("last_ts"))


def earliest_since(requests: DataFrame, cutoff, n: int = 500_000) -> DataFrame:
    """The ``n`` oldest requests after ``cutoff``, by instant then id, ranked 1..n.

    Counts per minute tell where each minute's ranks begin and which minutes are
    needed at all.  Only those are read again, and each is sorted on its own, so no
    task holds all ``n`` rows.
    """
    minute = F.date_trunc("minute", "request_timestamp")
    later = requests.filter(F.col("request_timestamp") > F.to_timestamp(F.lit(str(cutoff)))).select("id", "request_timestamp")
    counts = later.groupBy(minute.alias("minute")).agg(F.count(F.lit(1)).alias("rows")).withColumn("day", F.to_date("minute"))
    before = lambda window: F.coalesce(F.sum("rows").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = (counts.groupBy("day").agg(F.sum("rows").alias("rows"))
            .select("day", before(Window.orderBy("day")).alias("earlier_days")).filter(F.col("earlier_days") < int(n)))
    starts = checkpoint(counts.join(days, "day").select("minute", (F.col("earlier_days") + before(Window.partitionBy("day").orderBy("minute"))).alias("start"))
                        .filter(F.col("start") < int(n)))
    end = starts.agg((F.max("minute") + F.expr("interval 1 minute")).alias("end")).first()["end"]
    needed = later.filter(F.col("request_timestamp") < F.lit(end)).withColumn("minute", minute)
    rank = F.col("start") + F.row_number().over(Window.partitionBy("minute").orderBy("request_timestamp", "id"))
    return (needed.join(starts, "minute").select(rank.cast("long").alias("rank"), "id", "request_timestamp")
            .filter(F.col("rank") <= int(n)).orderBy("rank"))


def missing_days(requests: DataFrame, resources: DataFrame) -> DataFrame:
    """Runs of days without requests of a resource, between the first and last request date of all.

    A resource without any request misses the whole span; an empty store gives no rows.
    Only the distinct (resource, date) pairs are sorted.
    """
    span = requests.agg(F.min("request_date").alias("first"), F.max("request_date").alias("last")).where("first is not null")
    edges = resources.select(F.col("name").alias("resource")).distinct().join(F.broadcast(span)).select(
        "resource", F.explode(F.array(F.date_sub("first", 1), F.date_add("last", 1))).alias("day"))
    present = (requests.select("resource_id", F.col("request_date").alias("day")).distinct()
               .join(_names(resources, "resource_id", "resource"), "resource_id").select("resource", "day").distinct())
    following = F.lead("day").over(Window.partitionBy("resource").orderBy("day"))
    return (edges.unionByName(present).withColumn("next", following)
            .select("resource", F.date_add("day", 1).alias("first_day"), F.date_sub("next", 1).alias("last_day"),
                    (F.datediff("next", "day") - 1).cast("long").alias("days"))
            .where("days > 0"))


def list_resources(resources: DataFrame) -> DataFrame:
    """Resource names in binary ascending order."""
    return resources.select("name").distinct().orderBy("name")


def list_countries(countries: DataFrame) -> DataFrame:
    """Distinct non-null country names in binary ascending order."""
    return countries.select("name").filter(F.col("name").isNotNull()).distinct().orderBy("name")


# ------------------------------------------------------------- wide reports


def _recent(wide_merged: DataFrame, as_of, days: int) -> DataFrame:
    return wide_merged.filter(F.col("request_date") >= days_before(as_of, days))


def resource_summary(wide_merged: DataFrame, as_of, days: int = 7, approx: bool = False) -> DataFrame:
    """Per resource over the trailing days: requests, distinct endpoints, distinct countries.

    With ``approx`` the distinct counts are HyperLogLog++ estimates (5% target
    error, never below 1 for a non-empty group), which need no shuffle of the
    distinct values themselves.
    """
    recent = _recent(wide_merged, as_of, days)
    if approx:
        agg = recent.groupBy("resource").agg(
            F.count(F.lit(1)).alias("requests"),
            F.greatest(F.approx_count_distinct("endpoint", 0.02), F.lit(1)).cast("long").alias("unique_endpoints"),
            F.greatest(F.approx_count_distinct("country", 0.02), F.lit(1)).cast("long").alias("countries"))
    else:
        agg = recent.groupBy("resource").agg(
            F.count(F.lit(1)).alias("requests"),
            F.countDistinct("endpoint").alias("unique_endpoints"),
            F.countDistinct("country").alias("countries"))
    return agg.orderBy(F.col("requests").desc(), F.col("resource").asc())


def rank_resources(wide_merged: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Resources by request count over the trailing days, rank 1 the largest."""
    counts = _recent(wide_merged, as_of, days).groupBy("resource").agg(F.count(F.lit(1)).alias("requests"))
    return counts.select(
        F.row_number().over(Window.orderBy(F.col("requests").desc(), F.col("resource").asc())).alias("rank"),
        "resource", "requests")


def count_ontology_recent(wide_merged: DataFrame, ontology: str, as_of, days: int = 30) -> DataFrame:
    """OLS rows of the trailing days whose path names the ontology (case-sensitive)."""
    match = (_recent(wide_merged, as_of, days)
             .filter((F.col("resource") == "OLS")
                     & (ontology_id(F.col("resource"), F.col("endpoint")) == F.lit(ontology))))
    return match.agg(F.count(F.lit(1)).cast("long").alias("requests")).select(
        F.lit(ontology).alias("ontology_id"), "requests")


def count_param_recent(wide_merged: DataFrame, resource: str, name: str, value: str, as_of,
                       days: int = 30) -> DataFrame:
    """Rows of one resource in the trailing days whose JSON parameter equals the value."""
    match = (_recent(wide_merged, as_of, days)
             .filter((F.col("resource") == F.lit(resource))
                     & (json_param(F.col("parameters"), name) == F.lit(value))))
    return match.agg(F.count(F.lit(1)).cast("long").alias("requests")).select(
        F.lit(resource).alias("resource"), F.lit(name).alias("param_name"),
        F.lit(value).alias("param_value"), "requests")


def param_value_counts_recent(wide_merged: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Rows per (resource, parameter name, string value) over the trailing days."""
    entries = (_recent(wide_merged, as_of, days)
               .select("resource", F.explode(string_param_entries(F.col("parameters"))).alias("e")))
    return (entries.groupBy("resource", F.col("e.key").alias("param_name"), F.col("e.value").alias("param_value"))
            .agg(F.count(F.lit(1)).alias("requests")))


def reconcile_store_and_wide(star: Star, wide_merged: DataFrame) -> DataFrame:
    """(date, resource) pairs where the merged wide table and the store disagree."""
    store = (star.requests.groupBy("request_date", "resource_id").agg(F.count(F.lit(1)).alias("store_count"))
             .join(_names(star.resources, "resource_id", "resource"), "resource_id")
             .groupBy("request_date", "resource").agg(F.sum("store_count").cast("long").alias("store_count")))
    wide = wide_merged.groupBy("request_date", "resource").agg(F.count(F.lit(1)).alias("wide_count"))
    both = store.join(wide, ["request_date", "resource"], "full")
    return (both.select("request_date", "resource",
                        F.coalesce("store_count", F.lit(0)).cast("long").alias("store_count"),
                        F.coalesce("wide_count", F.lit(0)).cast("long").alias("wide_count"))
            .withColumn("difference", F.col("wide_count") - F.col("store_count"))
            .filter(F.col("difference") != 0))


def wide_usage_reports(wide_merged: DataFrame, as_of, ontology: str = "efo",
                       param_resource: str = "GWAS", param_name: str = "trait",
                       param_value: str = "diabetes") -> DataFrame:
    """The three standard reports in one table: 30-day ontology, 7-day summary, 30-day trait."""
    null_long = F.lit(None).cast("long")
    onto = count_ontology_recent(wide_merged, ontology, as_of, 30).select(
        F.lit("ontology").alias("report"), F.lit("OLS").alias("resource"), "requests",
        null_long.alias("unique_endpoints"), null_long.alias("countries"))
    summary = resource_summary(wide_merged, as_of, 7).select(
        F.lit("summary").alias("report"), "resource", "requests", "unique_endpoints", "countries")
    param = count_param_recent(wide_merged, param_resource, param_name, param_value, as_of, 30).select(
        F.lit("param").alias("report"), "resource", "requests",
        null_long.alias("unique_endpoints"), null_long.alias("countries"))
    return onto.unionByName(summary).unionByName(param)

