"""Ready-to-run jobs: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding the tables as ``<name>.parquet``.  Each job
reads whole tables and applies the library operators with the default
arguments documented below; callers needing other arguments use the
operators directly.  Jobs that write (staging, stores, compaction) put their
output in a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.functions.fingerprint import event_id
from hitlens.functions.params import json_param, params_json
from hitlens.functions.paths import ontology_id
from hitlens.functions.timestamps import date_parts, days_before, parse_timestamp, to_millis
from hitlens.functions.urls import endpoint_base, query_params
from hitlens.operators import filters, hits, parsing, reports, routing, search, store, wide
from hitlens.plans import compaction, load, summaries, sync
from hitlens.session import checkpoint, ensure_utc, fresh_dir, shared_root
from hitlens.sources import stores
from hitlens.sources.staging import read_staging_tree, routed_from_staged
from hitlens.sources.stores import RequestStore
from hitlens.sources.tables import read_hits, read_star, read_table, star_row_counts
from hitlens.sources.wide_table import WideTable

# The day after the last logged day: reports and windows are taken "as of" it.
AS_OF = "2025-07-01"
# Lookback that covers the whole logged year, so hit jobs read every hit.
FULL_SPAN_DAYS = 366
# Flagship search: GWAS searches for the diabetes trait.
FLAGSHIP_RESOURCE = "GWAS"
FLAGSHIP_ENDPOINT = "/gwas/search"
FLAGSHIP_PARAMETERS = {"trait": "diabetes"}
DEFAULT_ONTOLOGY = "efo"


def _prepare(spark: SparkSession) -> None:
    ensure_utc(spark)
    shared_root(spark)


def _hits(spark: SparkSession, root: str):
    _prepare(spark)
    return (read_table(spark, root, "web_hits"), read_table(spark, root, "ftp_hits"),
            read_table(spark, root, "routing_rules"))


def _routed(spark: SparkSession, root: str) -> DataFrame:
    web, ftp, rules = _hits(spark, root)
    return routing.route_hits(web, ftp, rules)


def _star(spark: SparkSession, root: str):
    _prepare(spark)
    return read_star(spark, root)


def _wide_merged(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return wide.dedup_wide_latest(read_table(spark, root, "wide_requests"))


def _wide_recent(spark: SparkSession, root: str, days: int) -> DataFrame:
    """The merged wide table as far as reports over the last ``days`` need it.

    Rows that merge share their instant, so those before the earliest instant of the
    recent dates can be left out before merging.
    """
    ensure_utc(spark)
    table = read_table(spark, root, "wide_requests")
    first = table.filter(F.col("request_date") >= days_before(AS_OF, days)).agg(F.min(F.unix_micros("request_timestamp"))).first()[0]
    since = F.lit(False) if first is None else F.coalesce(F.col("request_timestamp") >= F.timestamp_micros(F.lit(first)), F.lit(True))
    return wide.dedup_wide_latest(table.filter(since))


# ------------------------------------------------------------------ sources


def scan_web_hits(spark: SparkSession, root: str) -> DataFrame:
    """Exported web hits as the typed hit table."""
    ensure_utc(spark)
    return read_hits(spark, root, "web")


def scan_ftp_hits(spark: SparkSession, root: str) -> DataFrame:
    """Exported FTP hits as the typed hit table."""
    ensure_utc(spark)
    return read_hits(spark, root, "ftp")


def routing_rules_table(spark: SparkSession, root: str) -> DataFrame:
    """The routing rules with kind and match prefix."""
    return routing.rules_table(read_table(spark, root, "routing_rules"))


def scan_star(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the five store tables read with declared types."""
    return star_row_counts(_star(spark, root))


# ------------------------------------------------------------------ routing


def route_host(spark: SparkSession, root: str) -> DataFrame:
    """Web hits of whole-site rules (host equal ignoring case), one row per hit and rule."""
    web, _, rules = _hits(spark, root)
    return routing.route_host(web, rules)


def route_host_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Web hits of path-prefix rules on the rule's host, one row per hit and rule."""
    web, _, rules = _hits(spark, root)
    return routing.route_host_prefix(web, rules)


def route_ftp_phrase_prefix(spark: SparkSession, root: str) -> DataFrame:
    """FTP downloads matching a rule's file-name words, one row per hit and rule."""
    _, ftp, rules = _hits(spark, root)
    return routing.route_ftp_phrase_prefix(ftp, rules)


def route_hits(spark: SparkSession, root: str) -> DataFrame:
    """Every web and FTP hit labelled with each matching resource."""
    return _routed(spark, root)


def union_web_ftp(spark: SparkSession, root: str) -> DataFrame:
    """All hits of GWAS's web and FTP rules, one row per (hit, rule)."""
    web, ftp, rules = _hits(spark, root)
    return routing.union_web_ftp(web, ftp, rules, FLAGSHIP_RESOURCE)


def route_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hits per rule, resource and overall over the whole logged year."""
    web, ftp, rules = _hits(spark, root)
    web_w = hits.filter_lookback_days(web, AS_OF, FULL_SPAN_DAYS).drop("event_time")
    ftp_w = hits.filter_lookback_days(ftp, AS_OF, FULL_SPAN_DAYS).drop("event_time")
    return routing.route_hit_counts(routing.route_hits_with_patterns(web_w, ftp_w, rules), rules)


def filter_lookback_days(spark: SparkSession, root: str) -> DataFrame:
    """Web hits with valid instants in the whole logged year."""
    web, _, _ = _hits(spark, root)
    return hits.filter_lookback_days(web, AS_OF, FULL_SPAN_DAYS).select(
        "hit_id", "ts_text", "event_time", "host", "url_path", "fetched_at")


def latest_hits(spark: SparkSession, root: str) -> DataFrame:
    """The 5,000 newest web hits of the logged year."""
    web, _, _ = _hits(spark, root)
    return hits.latest_hits(hits.filter_lookback_days(web, AS_OF, FULL_SPAN_DAYS), 5000)


def unrouted_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Hits that no rule matches, per host and path section: applications not yet tracked, and rules that miss."""
    return routing.unrouted_traffic(*_hits(spark, root))


def stage_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Routed hits per resource and export delay in days."""
    return hits.export_delay(_routed(spark, root))


def ftp_file_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Distinct downloads and countries per routed FTP file and month."""
    _, ftp, rules = _hits(spark, root)
    return hits.ftp_file_downloads(routing.route_ftp_by_rule(ftp, rules))


# ------------------------------------------------------------- scalar views


def endpoint_base_view(spark: SparkSession, root: str) -> DataFrame:
    """Each web hit's endpoint: its path before the first '?'."""
    web, _, _ = _hits(spark, root)
    return web.select("hit_id", "url_path", endpoint_base(F.col("url_path")).alias("endpoint"))


def parse_query_params(spark: SparkSession, root: str) -> DataFrame:
    """Each web hit's decoded query parameters as a map (first value of a name wins)."""
    web, _, _ = _hits(spark, root)
    return web.select("hit_id", "url_path", query_params(F.col("url_path")).alias("parameters"))


def parse_timestamp_view(spark: SparkSession, root: str) -> DataFrame:
    """Each web hit's timestamp text as a UTC instant, null when not valid ISO-8601."""
    web, _, _ = _hits(spark, root)
    return web.select("hit_id", "ts_text", parse_timestamp(F.col("ts_text")).alias("event_time"))


def date_parts_view(spark: SparkSession, root: str) -> DataFrame:
    """UTC date, year, month and staging folder of each valid web hit instant."""
    web, _, _ = _hits(spark, root)
    ts = parse_timestamp(F.col("ts_text"))
    return (web.select("hit_id", ts.alias("event_time")).filter(F.col("event_time").isNotNull())
            .select("hit_id", "event_time", *date_parts(F.col("event_time"))))


def normalize_timestamp_view(spark: SparkSession, root: str) -> DataFrame:
    """Each valid web hit instant as the wide table stores it (millisecond precision)."""
    web, _, _ = _hits(spark, root)
    ts = parse_timestamp(F.col("ts_text"))
    return (web.select("hit_id", ts.alias("event_time")).filter(F.col("event_time").isNotNull())
            .select("hit_id", "event_time", to_millis(F.col("event_time")).alias("wide_ts")))


def country_default(spark: SparkSession, root: str) -> DataFrame:
    """Each web hit's country: null in the store, 'Unknown' in the wide table when missing."""
    web, _, _ = _hits(spark, root)
    return hits.country_default(web)


def params_to_json_view(spark: SparkSession, root: str) -> DataFrame:
    """Each web hit's query parameters as sorted, compact JSON text."""
    web, _, _ = _hits(spark, root)
    return web.select("hit_id", params_json(query_params(F.col("url_path"))).alias("parameters_json"))


def json_param_extract(spark: SparkSession, root: str) -> DataFrame:
    """The ``trait`` value of every wide row's parameters."""
    w = read_table(spark, root, "wide_requests")
    return w.select("parameters", json_param(F.col("parameters"), "trait").alias("value"))


def extract_ontology_id_view(spark: SparkSession, root: str) -> DataFrame:
    """The ontology named by each OLS wide row's entity path, '' for other rows."""
    w = read_table(spark, root, "wide_requests")
    return w.select("resource", "endpoint", ontology_id(F.col("resource"), F.col("endpoint")).alias("ontology_id"))


def event_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """The wide table's 64-bit event fingerprint of every row (country excluded)."""
    w = read_table(spark, root, "wide_requests")
    return w.select("resource", "endpoint", "parameters", "request_timestamp", event_id().alias("event_id"))


# -------------------------------------------------------------- parse layer


def parse_requests(spark: SparkSession, root: str) -> DataFrame:
    """Routed hits with valid instants parsed into requests (endpoint, date, country, parameters)."""
    return parsing.parse_requests(_routed(spark, root))


def reject_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """Every routed hit with status ok or rejected and why; rejected rows go to a quarantine folder."""
    checked = checkpoint(parsing.with_validation(_routed(spark, root)))
    parsing.write_quarantine(checked, fresh_dir(spark, "quarantine"), "reject-check")
    return checked.select("source", "hit_id", "resource", "ts_text", "status", "reason")


def dedup_requests(spark: SparkSession, root: str) -> DataFrame:
    """One parsed request per natural key; the earliest export wins whole."""
    return parsing.dedup_requests(parsing.parse_requests(_routed(spark, root))).drop("fetched_at")


def wide_from_files(spark: SparkSession, root: str) -> DataFrame:
    """Parsed hits as wide-table rows with the query string kept in the endpoint."""
    return wide.with_derived_columns(wide.wide_from_files(parsing.parse_requests(_routed(spark, root)))
                                     ).drop("event_id")


# ---------------------------------------------------------------- the store


def collect_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Each stored request's parameters folded into one map ({} when none)."""
    s = _star(spark, root)
    return store.collect_parameters(s.requests, s.parameters)


def denormalize_star(spark: SparkSession, root: str) -> DataFrame:
    """Each stored request with resource, endpoint and country names and its parameters."""
    return store.denormalize_star(_star(spark, root))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts of the store's length, uniqueness and foreign-key rules."""
    return store.check_constraints(_star(spark, root))


def lookup_resource_id(spark: SparkSession, root: str) -> DataFrame:
    """Key of the resource named GWAS."""
    return store.lookup_name_to_id(_star(spark, root).resources, "resource", FLAGSHIP_RESOURCE)


def resolve_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    """Parsed requests with store keys in place of resource, endpoint and country names."""
    s = _star(spark, root)
    parsed = parsing.parse_requests(_routed(spark, root))
    return store.resolve_keys(parsed, s.resources, s.endpoints, s.countries).select(
        "hit_id", "request_date", "request_timestamp", "resource_id", "endpoint_id", "country_id")


def _keyed_batch(spark: SparkSession, root: str):
    s = _star(spark, root)
    survivors = parsing.dedup_requests(parsing.parse_requests(_routed(spark, root)))
    keyed = store.resolve_keys(survivors, s.resources, s.endpoints, s.countries)
    return s, survivors, keyed


def insert_new_requests(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated, keyed requests from the hits whose natural key is not stored yet."""
    s, _, keyed = _keyed_batch(spark, root)
    return store.insert_new_requests(keyed, s.requests).select(
        "request_date", "request_timestamp", "resource_id", "endpoint_id", "country_id")


def _new_survivors(spark: SparkSession, root: str) -> DataFrame:
    """Survivors whose natural key (by names) is not stored yet."""
    s = _star(spark, root)
    survivors = parsing.dedup_requests(parsing.parse_requests(_routed(spark, root)))
    stored = store.denormalize_star(s).select(*parsing.REQUEST_KEY)
    return store.new_request_rows(survivors, stored, parsing.REQUEST_KEY)


def explode_parameters(spark: SparkSession, root: str) -> DataFrame:
    """One row per parameter of each request the hits would newly add to the store."""
    return store.explode_parameters(_new_survivors(spark, root))


def upsert_resources(spark: SparkSession, root: str) -> DataFrame:
    """The resource dimension after get-or-create of every routed resource name."""
    s = _star(spark, root)
    names = _routed(spark, root).select(F.col("resource").alias("name"))
    return store.upsert_names(s.resources, names)


def upsert_countries(spark: SparkSession, root: str) -> DataFrame:
    """The country dimension after get-or-create of every parsed country name."""
    s = _star(spark, root)
    names = parsing.parse_requests(_routed(spark, root)).select(F.col("country").alias("name"))
    return store.upsert_names(s.countries, names, skip_blank=True)


def upsert_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """The endpoint dimension after get-or-create of every parsed (path, resource)."""
    s = _star(spark, root)
    parsed = parsing.parse_requests(_routed(spark, root))
    resources = store.upsert_names(s.resources, parsed.select(F.col("resource").alias("name")))
    pairs = (parsed.select("endpoint", "resource").distinct()
             .join(resources.select(F.col("id").alias("resource_id"), F.col("name").alias("resource")),
                   "resource")
             .select(F.col("endpoint").alias("path"), "resource_id"))
    return store.upsert_endpoints(s.endpoints, pairs)


# ------------------------------------------------------------------- search


def search_resource(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: GWAS requests under /gwas/search with trait=diabetes."""
    return search.search_resource(_star(spark, root), FLAGSHIP_RESOURCE, endpoint=FLAGSHIP_ENDPOINT,
                                  parameters=FLAGSHIP_PARAMETERS)


def search_parsed_requests(spark: SparkSession, root: str) -> DataFrame:
    """Flagship over requests parsed and de-duplicated straight from the hits."""
    requests = parsing.dedup_requests(parsing.parse_requests(_routed(spark, root)))
    return search.search_requests(requests, FLAGSHIP_RESOURCE, endpoint=FLAGSHIP_ENDPOINT,
                                  parameters=FLAGSHIP_PARAMETERS)


def search_all(spark: SparkSession, root: str) -> DataFrame:
    """All resources' requests with trait=diabetes."""
    return search.search_all(_star(spark, root), parameters=FLAGSHIP_PARAMETERS)


def search_ontology(spark: SparkSession, root: str) -> DataFrame:
    """Distinct OLS requests naming ontology efo by path word or ontologyId parameter."""
    return search.search_ontology(_star(spark, root), DEFAULT_ONTOLOGY)


def search_stats(spark: SparkSession, root: str) -> DataFrame:
    """The search form for OLS with ontology efo (dispatches to the ontology search)."""
    return search.search_stats(_star(spark, root), "OLS", ontology_id=DEFAULT_ONTOLOGY)


def union_ontology_matches(spark: SparkSession, root: str) -> DataFrame:
    """Each OLS request matching efo, and whether by path, parameter or both."""
    return search.union_ontology_matches(_star(spark, root), DEFAULT_ONTOLOGY)


def match_ontology_param(spark: SparkSession, root: str) -> DataFrame:
    """OLS requests whose ontologyId parameter is efo."""
    s = _star(spark, root)
    return filters.match_ontology_param(s.requests, s.resources, s.parameters, DEFAULT_ONTOLOGY).select(
        "id", "request_date", "endpoint_id", "request_timestamp", "country_id")


def ontology_usage_counts(spark: SparkSession, root: str) -> DataFrame:
    """For every ontology seen in OLS requests, how many requests name it."""
    return search.ontology_usage_counts(_star(spark, root))


def country_usage_by_resource(spark: SparkSession, root: str) -> DataFrame:
    """Requests per resource and country (every search-form combination at once)."""
    return search.country_usage_by_resource(_star(spark, root))


def filter_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Requests dated in the first quarter of 2025."""
    return filters.filter_date_range(_star(spark, root).requests, "2025-01-01", "2025-03-31")


def filter_country(spark: SparkSession, root: str) -> DataFrame:
    """Requests from the United Kingdom."""
    s = _star(spark, root)
    return filters.filter_country(s.requests, s.countries, "United Kingdom")


def filter_resource(spark: SparkSession, root: str) -> DataFrame:
    """Requests of resource OLS, with the resource name."""
    s = _star(spark, root)
    return filters.filter_resource(s.requests, s.resources, "OLS").select(
        "id", "resource", "request_date", "endpoint_id", "request_timestamp", "country_id")


def filter_endpoint_like(spark: SparkSession, root: str) -> DataFrame:
    """Requests whose endpoint path starts (as a LIKE prefix) with /ols4/ontologies/."""
    s = _star(spark, root)
    return filters.filter_endpoint_like(s.requests, s.endpoints, "/ols4/ontologies/").select(
        "id", "endpoint_path", "request_date", "resource_id", "request_timestamp", "country_id")


def filter_params_all(spark: SparkSession, root: str) -> DataFrame:
    """Requests carrying both q='cell type' and ontologyId='efo'."""
    s = _star(spark, root)
    return filters.filter_params_all(s.requests, s.parameters, {"q": "cell type", "ontologyId": "efo"})


def filter_path_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Requests whose path words include 'ontologies' and efo or go, not 'terms', and a word starting 'class'."""
    s = _star(spark, root)
    return filters.filter_path_tokens(s.requests, s.endpoints, all_of=["ontologies"], any_of=["efo", "go"],
                                      none_of=["terms"], prefix=["class"]).select(
        "id", "endpoint_path", "request_date", "resource_id", "request_timestamp", "country_id")


def filter_since(spark: SparkSession, root: str) -> DataFrame:
    """Requests in the 30 days before the reporting date (strictly later than the cutoff)."""
    return filters.filter_since(_star(spark, root).requests, AS_OF, 30)


def filter_trailing_days(spark: SparkSession, root: str) -> DataFrame:
    """Wide rows dated 30 days before the reporting date or later."""
    return filters.filter_trailing_days(read_table(spark, root, "wide_requests"), AS_OF, 30)


# ------------------------------------------------------------------ reports


def daily_request_stats(spark: SparkSession, root: str) -> DataFrame:
    """Requests per date, resource, endpoint path and country (unknown country its own group)."""
    return reports.daily_request_stats(_star(spark, root))


def monthly_resource_usage(spark: SparkSession, root: str) -> DataFrame:
    """Requests, distinct endpoints and distinct known countries per resource and month."""
    return reports.monthly_resource_usage(_star(spark, root))


def endpoint_trend(spark: SparkSession, root: str) -> DataFrame:
    """Requests per endpoint and week with the change from the week before."""
    return reports.endpoint_trend(_star(spark, root))


def resource_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per resource: totals and its ten busiest endpoints."""
    return reports.resource_stats(_star(spark, root), 10)


def parameter_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per parameter name: how often it occurs and its ten most frequent values."""
    return reports.parameter_stats(_star(spark, root).parameters, 10)


def hourly_request_profile(spark: SparkSession, root: str) -> DataFrame:
    """Requests per resource and UTC hour of day over the whole store."""
    return reports.hourly_request_profile(_star(spark, root))


def table_extent(spark: SparkSession, root: str) -> DataFrame:
    """Row count and first/last instant of the request store."""
    return reports.table_extent(_star(spark, root).requests)


def earliest_since(spark: SparkSession, root: str) -> DataFrame:
    """The 500,000 oldest requests after the first of 2025."""
    return reports.earliest_since(_star(spark, root).requests, "2025-01-01 00:00:00", 500_000)


def missing_days(spark: SparkSession, root: str) -> DataFrame:
    """Runs of days on which a resource has no stored requests: exports and loads to run again."""
    s = _star(spark, root)
    return reports.missing_days(s.requests, s.resources)


def list_resources(spark: SparkSession, root: str) -> DataFrame:
    """Resource names in order, as the search form offers them."""
    return reports.list_resources(_star(spark, root).resources)


def list_countries(spark: SparkSession, root: str) -> DataFrame:
    """Country names in order, as the search form offers them."""
    return reports.list_countries(_star(spark, root).countries)


def dedup_wide_latest(spark: SparkSession, root: str) -> DataFrame:
    """The wide table merged: one row per event fingerprint, latest insert wins."""
    return _wide_merged(spark, root)


def resource_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per resource over the last 7 days: requests, distinct endpoints and countries."""
    return reports.resource_summary(_wide_recent(spark, root, 7), AS_OF, 7)


def resource_summary_approx(spark: SparkSession, root: str) -> DataFrame:
    """The 7-day summary with approximate distinct counts."""
    return reports.resource_summary(_wide_recent(spark, root, 7), AS_OF, 7, approx=True)


def summary_history(spark: SparkSession, root: str) -> DataFrame:
    """The 7-day summary per resource for every past day, from a table of daily summaries."""
    daily = summaries.write_daily_summaries(_wide_merged(spark, root), fresh_dir(spark, "daily-summaries"))
    return summaries.summary_history(daily, 7)


def rank_resources(spark: SparkSession, root: str) -> DataFrame:
    """Resources ranked by wide-table requests over the last 7 days."""
    return reports.rank_resources(_wide_recent(spark, root, 7), AS_OF, 7)


def count_ontology_recent(spark: SparkSession, root: str) -> DataFrame:
    """OLS wide rows of the last 30 days whose path names efo."""
    return reports.count_ontology_recent(_wide_recent(spark, root, 30), DEFAULT_ONTOLOGY, AS_OF, 30)


def count_param_recent(spark: SparkSession, root: str) -> DataFrame:
    """GWAS wide rows of the last 30 days with trait exactly diabetes."""
    return reports.count_param_recent(_wide_recent(spark, root, 30), "GWAS", "trait", "diabetes", AS_OF, 30)


def param_value_counts_recent(spark: SparkSession, root: str) -> DataFrame:
    """Wide rows of the last 30 days per resource, parameter name and value."""
    return reports.param_value_counts_recent(_wide_recent(spark, root, 30), AS_OF, 30)


def wide_usage_reports(spark: SparkSession, root: str) -> DataFrame:
    """The wide table's three standard reports as of the reporting date."""
    return reports.wide_usage_reports(checkpoint(_wide_recent(spark, root, 30)), AS_OF)


def reconcile_store_and_wide(spark: SparkSession, root: str) -> DataFrame:
    """Dates and resources where the merged wide table and the store disagree."""
    return reports.reconcile_store_and_wide(_star(spark, root), _wide_merged(spark, root))


# ------------------------------------------------------- staging and stores


def _export_full_span(spark: SparkSession, root: str, work: str):
    """Stages every routed hit of the logged year under ``work/staging``."""
    web, ftp, rules = _hits(spark, root)
    return load.export_routed_hits(web, ftp, rules, os.path.join(work, "staging"), AS_OF, FULL_SPAN_DAYS,
                                   work_dir=os.path.join(work, "staging-write"))


def export_routed_hits(spark: SparkSession, root: str) -> DataFrame:
    """Routes and stages the whole logged year (one window), returning the routed rows."""
    work = fresh_dir(spark, "export")
    result = _export_full_span(spark, root, work)
    return result.routed.select("source", "hit_id", "resource", "window_start", "ts_text", "host",
                                "url_path", "file_name", "country_name", "fetched_at")


def stage_hits(spark: SparkSession, root: str) -> DataFrame:
    """Stages the logged year and reads the staging tree back."""
    work = fresh_dir(spark, "stage")
    _export_full_span(spark, root, work)
    staged, _ = read_staging_tree(spark, os.path.join(work, "staging"))
    return staged.select("folder_date", "resource", "hit_id", "ts_text", "host", "url_path", "file_name",
                         "country_name")


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per staged folder: files, hits, accepted hits, distinct endpoints and countries."""
    work = fresh_dir(spark, "audit")
    _export_full_span(spark, root, work)
    staged, _ = read_staging_tree(spark, os.path.join(work, "staging"))
    return load.load_audit(parsing.with_validation(routed_from_staged(staged))).select(
        "folder_date", "resource", "files", "total", "accepted", "endpoints", "countries")


def _loaded_store(spark: SparkSession, root: str, work: str) -> RequestStore:
    """Stages the logged year and loads it into a store on top of the given tables."""
    _export_full_span(spark, root, work)
    target = RequestStore(spark, os.path.join(work, "store"), base=_star(spark, root))
    load.load_staged_requests(spark, os.path.join(work, "staging"), target, os.path.join(work, "quarantine"))
    return target


def load_staged_requests(spark: SparkSession, root: str) -> DataFrame:
    """The request store after loading the logged year on top of the given tables."""
    return load.canonical_requests(_loaded_store(spark, root, fresh_dir(spark, "load")))


def compact_request_store(spark: SparkSession, root: str) -> DataFrame:
    """The loaded request store, rewritten into one partition per year and read back."""
    work = fresh_dir(spark, "compact-store")
    compacted = compaction.compact_store(_loaded_store(spark, root, work), os.path.join(work, "compacted"))
    return load.canonical_requests(compacted).withColumn("year", F.year("request_date"))


def write_requests(spark: SparkSession, root: str) -> DataFrame:
    """Writes the denormalised store partitioned by request date and reads it back."""
    out = fresh_dir(spark, "requests")
    return stores.write_requests(store.denormalize_star(_star(spark, root)), out)


def write_wide(spark: SparkSession, root: str) -> DataFrame:
    """Writes the wide table with derived columns, partitioned by year and month."""
    ensure_utc(spark)
    rows = wide.with_derived_columns(read_table(spark, root, "wide_requests")).drop("synced_at")
    return stores.write_wide(rows, fresh_dir(spark, "wide")).select(
        "request_date", "request_timestamp", "resource", "endpoint", "country", "parameters",
        "endpoint_base", "ontology_id", "event_id", "year", "month")


SYNC_AS_OF = AS_OF + " 00:00:00"


def _wide_table(spark: SparkSession, root: str, path: str) -> WideTable:
    """A wide table at ``path`` that starts with the given rows."""
    ensure_utc(spark)
    table = WideTable(spark, path)
    table.overwrite(read_table(spark, root, "wide_requests"))
    return table


def sync_recent_to_wide(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled sync: the store's last 30 days merged into the wide table."""
    table = _wide_table(spark, root, fresh_dir(spark, "wide-recent"))
    return sync.sync_store_to_wide(_star(spark, root), table, SYNC_AS_OF, 30).merged


def sync_all_to_wide(spark: SparkSession, root: str) -> DataFrame:
    """Backfill: the whole store merged into the wide table."""
    table = _wide_table(spark, root, fresh_dir(spark, "wide-all"))
    return sync.sync_store_to_wide(_star(spark, root), table, SYNC_AS_OF, None).merged


def sync_files_to_wide(spark: SparkSession, root: str) -> DataFrame:
    """Stages the last logged day, then loads that day's folder into the wide table."""
    work = fresh_dir(spark, "wide-files")
    web, ftp, rules = _hits(spark, root)
    day = "2025-06-30"
    load.export_routed_hits(web, ftp, rules, os.path.join(work, "staging"), AS_OF, 1,
                            work_dir=os.path.join(work, "staging-write"))
    table = _wide_table(spark, root, os.path.join(work, "wide"))
    return sync.sync_files_to_wide(spark, os.path.join(work, "staging"), table, day, SYNC_AS_OF).merged


def compact_wide_table(spark: SparkSession, root: str) -> DataFrame:
    """Writes a merged copy of the wide table to a new location."""
    ensure_utc(spark)
    return sync.compact_wide_table(read_table(spark, root, "wide_requests"), fresh_dir(spark, "compact"))
