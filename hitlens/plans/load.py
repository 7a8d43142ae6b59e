"""Export routed hits to the staging area and load staged hits into the store.

Export: read both hit sources with explicit schemas, keep the lookback
window, route once per source, write JSON per window day and resource, and
count hits per rule and resource.

Load: parse staged hits, quarantine bad timestamps, de-duplicate on the
natural key, get-or-create dimension keys, keep only requests whose key is
not stored yet, and write them with their parameters as one committed load.
New ids (dimensions, requests, parameters) follow the last load's, which the
store's log knows, so no load reads the ids already stored.
Staged files already consumed by a committed load are skipped, and the
anti-join on the natural key makes a replayed hit add nothing.  The same
``merge_staged`` step serves the streaming ingest per micro-batch.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.functions.urls import endpoint_base, query_params
from hitlens.operators import hits as hit_ops
from hitlens.operators import parsing, routing, store
from hitlens.operators.numbering import NewIds
from hitlens.operators.sizing import broadcast_if_small
from hitlens.session import checkpoint
from hitlens.sources.staging import glob_exists, read_staging_tree, routed_from_staged, set_aside, with_tree_columns, write_staging
from hitlens.sources.stores import ANY_ORDER, CHANGEABLE, EXPORT, RequestStore, new_load_id

UNREADABLE = "_unreadable"
CANONICAL_COLUMNS = ["request_date", "request_timestamp", "resource", "endpoint", "country", "parameters"]


@dataclass
class ExportResult:
    routed: DataFrame
    counts: DataFrame
    folders: list[str]
    window_start: dt.date


def export_routed_hits(web: DataFrame, ftp: DataFrame, rules: DataFrame, staging_root: str,
                       as_of, days: int = 1, work_dir: str | None = None) -> ExportResult:
    """Route the window's hits and stage them under ``YYYY/MM/DD/<resource>/``.

    The folder date is the window start.  The hits are routed once and the
    routed rows checkpointed in the shared folder; staging and the per-rule
    and per-resource counts all read that one result.
    """
    start, _ = hit_ops.window_bounds(as_of, days)
    web_w = hit_ops.filter_lookback_days(web, as_of, days).drop("event_time")
    ftp_w = hit_ops.filter_lookback_days(ftp, as_of, days).drop("event_time")
    routed = checkpoint(routing.route_hits_with_patterns(web_w, ftp_w, rules)
                        .withColumn("window_start", F.lit(start)))
    counts = routing.route_hit_counts(routed, rules)
    routed = routed.drop("patterns")
    work = work_dir or staging_root.rstrip("/") + f"-write-{new_load_id()[:8]}"
    folders = write_staging(routed, staging_root, start, work)
    # Hit counts per rule and resource, kept beside the tree (ignored by tree reads).
    (counts.withColumn("window_start", F.lit(start)).coalesce(1)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("window_start").parquet(os.path.join(staging_root, "_counts")))
    return ExportResult(routed=routed, counts=counts, folders=folders, window_start=start)


def load_audit(checked: DataFrame) -> DataFrame:
    """Per staged folder (day, resource): files, total, accepted, distinct endpoints and countries."""
    ok = F.col("status") == "ok"
    endpoint = endpoint_base(F.coalesce(F.col("url_path"), F.lit("")))
    country = F.nullif(F.col("country_name"), F.lit(""))
    return (checked.groupBy(F.col("folder_date"), F.col("resource"))
            .agg(F.countDistinct("file_path").alias("files"),
                 F.count(F.lit(1)).alias("total"),
                 F.count_if(ok).alias("accepted"),
                 F.countDistinct(F.when(ok, endpoint)).alias("endpoints"),
                 F.countDistinct(F.when(ok, country)).alias("countries")))


def load_audit_by_file(checked: DataFrame) -> DataFrame:
    """Per staged file: hits, accepted hits, distinct endpoints and countries."""
    ok = F.col("status") == "ok"
    endpoint = endpoint_base(F.coalesce(F.col("url_path"), F.lit("")))
    country = F.nullif(F.col("country_name"), F.lit(""))
    return (checked.groupBy("file_path", "folder_date", "resource")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(ok).alias("accepted"),
                 F.countDistinct(F.when(ok, endpoint)).alias("endpoints"),
                 F.countDistinct(F.when(ok, country)).alias("countries")))


@dataclass
class LoadResult:
    load_id: str
    audit: DataFrame
    rejected: DataFrame
    added: DataFrame
    added_by_folder: DataFrame


def merge_staged(staged: DataFrame, store_: RequestStore, load_id: str, quarantine_dir: str,
                 any_order: bool = False) -> LoadResult:
    """Loads staged tree rows into the store as one committed load.

    ``staged`` has the tree columns (``file_path``, ``folder_date``,
    ``resource`` and the hit fields).  Files consumed by earlier committed
    loads are skipped, and a load that failed leaves nothing to see, so a
    retried batch never adds rows twice.

    With ``any_order`` the order in which files arrive doesn't matter: a copy of a
    request that de-duplication would prefer replaces the one that an earlier
    load with ``any_order`` added, under the same id.  Other stored requests never change.
    """
    fresh = staged.join(broadcast_if_small(store_.loaded_files()), "file_path", "left_anti")  # then no hit is shuffled for it
    checked = checkpoint(parsing.with_validation(routed_from_staged(fresh)))
    rejected = checked.filter(F.col("status") == "rejected")
    parsing.write_quarantine(checked, quarantine_dir, load_id)
    audit = load_audit(checked)

    parsed = parsing.parse_requests(checked.filter(F.col("status") == "ok"))
    # parameters are decoded from the url_path where they are written, and travel through no join
    survivors = checkpoint(parsing.dedup_requests(parsed).drop("parameters"))
    current = store_.star()
    ids = store_.new_ids()
    part = f"{load_id}-{new_load_id()[:8]}"

    added_resources = store.new_names(current.resources, survivors.select(F.col("resource").alias("name")),
                                      ids=ids)
    added_countries = store.new_names(current.countries, survivors.select(F.col("country").alias("name")),
                                      skip_blank=True, ids=ids)
    resources = current.resources.select("id", "name").unionByName(added_resources)
    countries = current.countries.select("id", "name").unionByName(added_countries)
    pairs = (survivors.select("endpoint", "resource").distinct()
             .join(resources.select(F.col("id").alias("resource_id"), F.col("name").alias("resource")), "resource")
             .select(F.col("endpoint").alias("path"), "resource_id"))
    added_endpoints = store.new_endpoints(current.endpoints, pairs, ids=ids)
    endpoints = current.endpoints.select("id", "path", "resource_id").unionByName(added_endpoints)
    store_.write(part, {"resources": added_resources, "countries": added_countries, "endpoints": added_endpoints})

    keyed = checkpoint(store.resolve_keys(survivors, resources, endpoints, countries))
    if any_order:
        added = _changed_dates(keyed, store_, ids)
        requests = added.drop("changed")
        added = added.filter("changed")
    else:
        added = requests = ids.number(store.insert_new_requests(keyed, current.requests)).withColumn("parameters", query_params(F.col("url_path")))
    params = requests.select(F.col("id").alias("request_id"), "request_date",
                             F.explode("parameters").alias("param_name", "param_value"))
    params = ids.number(params)

    if any_order:
        # rows of this part are seen as soon as they are written, so their keys and ids are made known first
        for visible in (part, ANY_ORDER):
            store_.commit(load_id, visible, ids)
    store_.write(ANY_ORDER if any_order else part, {"parameters": params, "requests": requests})
    (load_audit_by_file(checked).withColumn("load_id", F.lit(load_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_id").parquet(os.path.join(store_.root, "_audit")))
    store_.commit(load_id, part, ids, checked.select("file_path"))
    hit = ["hit_id", "resource", "fetched_at"]
    origin = checked.groupBy(*hit).agg(F.min("folder_date").alias("folder_date"))
    by_folder = added.select(*hit).join(origin, hit).groupBy("folder_date", "resource").agg(F.count(F.lit(1)).alias("new_requests"))
    return LoadResult(load_id=load_id, audit=audit, rejected=rejected, added=added.select(*CANONICAL_COLUMNS), added_by_folder=by_folder)


def _changed_dates(keyed: DataFrame, store_: RequestStore, ids: NewIds) -> DataFrame:
    """All changeable requests of the dates that the batch changes, after the change; ``changed`` marks the batch's own.

    Of a stored and a new copy the earlier export stays.
    """
    batch = store.insert_new_requests(keyed, store_.table("requests", without_part=ANY_ORDER))
    batch = batch.withColumns({"export": F.struct(*EXPORT.names).cast(EXPORT), "changed": F.lit(True), "id": F.lit(None).cast("long")})
    stored = store_.changeable(batch.select("request_date").distinct()).withColumn("changed", F.lit(False))
    columns = [*CHANGEABLE.names, "changed"]
    both = stored.select(*columns).unionByName(batch.select(*columns))
    rest = F.struct(*(c for c in columns if c not in (*store.REQUEST_KEY_IDS, "id")))
    merged = checkpoint(both.groupBy(*store.REQUEST_KEY_IDS).agg(
        F.max("id").alias("id"), F.min_by(rest, F.struct("export", "changed")).alias("_row")).select(*store.REQUEST_KEY_IDS, "id", "_row.*"))
    dates = broadcast_if_small(merged.filter("changed").select("request_date").distinct())
    merged = merged.join(dates, "request_date", "left_semi")
    numbered = merged.filter("id is not null").unionByName(ids.number(merged.filter("id is null")))
    names = keyed.select("resource_id", "resource", "endpoint_id", "endpoint").distinct()
    return checkpoint(numbered.join(names, ["resource_id", "endpoint_id"], "left").withColumns(
        {c: F.col(f"export.{c}") for c in ("country", "hit_id", "fetched_at")} | {"parameters": query_params(F.col("export.url_path"))}))


def report_unreadable(unreadable: DataFrame, quarantine_dir: str, load_id: str) -> None:
    """Lists the staged files that a load could not read, with the reason, beside the rejected hits."""
    (unreadable.withColumn("load_id", F.lit(load_id)).coalesce(1)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_id").parquet(os.path.join(quarantine_dir, UNREADABLE)))


def unread_files(spark: SparkSession, quarantine_dir: str, store_: RequestStore) -> list[str]:
    """Files that earlier loads could not read, that still exist and no load has taken since."""
    folder = os.path.join(quarantine_dir, UNREADABLE)
    if not glob_exists(spark, os.path.join(folder, "load_id=*")):
        return []
    listed = spark.read.schema("file_path string").parquet(folder).select("file_path").distinct()
    paths = [unquote(r.file_path) for r in listed.join(store_.loaded_files(), "file_path", "left_anti").collect()]
    return [p for p in paths if glob_exists(spark, p)]


def load_staged_requests(spark: SparkSession, staging_root: str, store_: RequestStore,
                         quarantine_dir: str, load_id: str | None = None) -> LoadResult:
    """Loads every staged file of the tree not yet consumed into the store.

    Consumed files aren't opened again.  Files that can't be read are listed in
    the quarantine folder and tried again by the next load.
    """
    load_id = load_id or new_load_id()
    staged, unreadable = read_staging_tree(spark, staging_root, skip=store_.loaded_files())
    report_unreadable(unreadable, quarantine_dir, load_id)
    return merge_staged(staged, store_, load_id, quarantine_dir)


def load_and_set_aside(spark: SparkSession, staging_root: str, processed_root: str, store_: RequestStore, quarantine_dir: str) -> DataFrame:
    """Loads the staging area, then moves the loaded files to the processed area.

    Files move after their requests are committed.  What a run that stopped in
    between left behind is known as loaded, so the next run only moves it.  Files
    that can't be read are listed in the quarantine folder and stay; they
    load once they are repaired.

    Returns one row per folder that held files at the start: folder_date, resource,
    ``outcome`` (``failed`` if a file couldn't be read, else ``processed``), the
    ``hits`` loaded and the ``new_requests`` they added.
    """
    set_aside(spark, staging_root, processed_root, store_.loaded_files())
    load_id = new_load_id()
    result = load_staged_requests(spark, staging_root, store_, quarantine_dir, load_id)
    unreadable = with_tree_columns(spark.read.schema("file_path string, reason string, load_id string")
                                   .parquet(os.path.join(quarantine_dir, UNREADABLE)).filter(F.col("load_id") == load_id))
    folder = ["folder_date", "resource"]
    failed = unreadable.groupBy(*folder).agg(F.lit("failed").alias("outcome"))
    report = checkpoint(
        result.audit.select(*folder, F.col("accepted").alias("hits")).join(failed, folder, "full").join(result.added_by_folder, folder, "left")
        .select(*folder, F.coalesce("outcome", F.lit("processed")).alias("outcome"), *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("hits", "new_requests"))))
    set_aside(spark, staging_root, processed_root, store_.loaded_files())
    return report


def canonical_requests(store_: RequestStore) -> DataFrame:
    """The whole store as one row per request: names, country and parameter map."""
    return store.denormalize_star(store_.star()).select(*CANONICAL_COLUMNS)

