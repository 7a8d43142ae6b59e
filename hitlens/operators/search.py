"""The search entry point: how many stored requests match these filters?

Three forms share the date and country filters:

* one resource (exact name) with optional endpoint prefix and parameter pairs,
* ``ALL`` resources with the same filters,
* the ontology search for ``OLS``: distinct requests naming an ontology by a
  path word or by their ``ontologyId`` parameter.

Each is a filtered scan of the requests, semi-joins against the filtered
dimensions and one global count (partial counts per task, one tiny exchange).
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.functions.paths import ONTOLOGY_PATH_PATTERN, ONTOLOGY_RESOURCE, path_words
from hitlens.operators.filters import (
    filter_country,
    filter_date_range,
    filter_endpoint_like,
    filter_params_all,
    is_all,
    resource_ids,
)
from hitlens.operators.sizing import broadcast_if_small
from hitlens.sources.tables import Star

ONTOLOGY_PARAM = "ontologyId"


def clean_parameters(parameters) -> dict[str, str]:
    """Parameter filters from a mapping or JSON text.

    Pairs with an empty name or value are dropped; a later repeated key wins
    (JSON objects keep their last value).  Unparseable JSON or a value that
    is not an object raises ``ValueError``.
    """
    if parameters is None or parameters == "":
        return {}
    if isinstance(parameters, str):
        try:
            parameters = json.loads(parameters)
        except json.JSONDecodeError as exc:
            raise ValueError(f"parameters are not valid JSON: {exc}") from exc
    if not isinstance(parameters, Mapping):
        raise ValueError("parameters must be an object of names to values")
    out: dict[str, str] = {}
    for k, v in parameters.items():
        if k is None or v is None or str(k) == "" or str(v) == "":
            continue
        out[str(k)] = str(v)
    return out


def _count(df: DataFrame, label: str) -> DataFrame:
    return (df.agg(F.count(F.lit(1)).alias("matching_requests"))
            .select(F.lit(label).alias("resource"), "matching_requests")
            .filter(F.col("matching_requests") > 0))


def _common(star: Star, start_date, end_date, country, endpoint, parameters) -> DataFrame:
    req = filter_date_range(star.requests, start_date, end_date)
    req = filter_country(req, star.countries, country)
    if endpoint:
        req = filter_endpoint_like(req, star.endpoints, endpoint).drop("endpoint_path")
    pairs = clean_parameters(parameters)
    return filter_params_all(req, star.parameters, pairs)


def search_resource(star: Star, resource_name: str, start_date=None, end_date=None, country=None,
                    endpoint=None, parameters=None) -> DataFrame:
    """Count one resource's requests under the optional filters; no row when zero."""
    req = star.requests.join(resource_ids(star.resources, resource_name).select("resource_id"),
                             "resource_id", "left_semi")
    req = _common(Star(star.resources, star.endpoints, star.countries, req, star.parameters),
                  start_date, end_date, country, endpoint, parameters)
    return _count(req, resource_name)


def search_all(star: Star, start_date=None, end_date=None, country=None, endpoint=None,
               parameters=None) -> DataFrame:
    """Count requests of every resource under the filters, labelled ``ALL``."""
    return _count(_common(star, start_date, end_date, country, endpoint, parameters), "ALL")


def ontology_flags(star: Star, ontology_id: str, start_date=None, end_date=None,
                   country=None, resource_name: str = ONTOLOGY_RESOURCE) -> DataFrame:
    """Requests of the ontology resource with ``by_path`` and ``by_param`` flags.

    The path test runs on the endpoint dimension (whole words only, so ``go``
    does not match ``gorilla``); the parameter test reads only ``ontologyId``
    rows equal to the id.  Both are joined to the requests by left joins, so
    a request matching both counts once.
    """
    oid = ontology_id.lower()
    req = star.requests.join(resource_ids(star.resources, resource_name).select("resource_id"),
                             "resource_id", "left_semi")
    req = filter_date_range(req, start_date, end_date)
    req = filter_country(req, star.countries, country)
    eps = broadcast_if_small(
        star.endpoints.filter(F.array_contains(path_words(F.col("path")), oid))
        .select(F.col("id").alias("endpoint_id"), F.lit(True).alias("by_path")))
    par = (star.parameters.filter((F.col("param_name") == ONTOLOGY_PARAM) & (F.col("param_value") == oid))
           .select(F.col("request_id").alias("id"), "request_date").distinct()
           .withColumn("by_param", F.lit(True)))
    return (req.join(eps, "endpoint_id", "left")
            .join(par, ["id", "request_date"], "left")
            .select("id", "request_date",
                    F.coalesce("by_path", F.lit(False)).alias("by_path"),
                    F.coalesce("by_param", F.lit(False)).alias("by_param")))


def search_ontology(star: Star, ontology_id: str, start_date=None, end_date=None,
                    country=None) -> DataFrame:
    """Distinct OLS requests naming the ontology by path word or parameter; no row when zero."""
    flags = ontology_flags(star, ontology_id, start_date, end_date, country)
    return _count(flags.filter(F.col("by_path") | F.col("by_param")), ONTOLOGY_RESOURCE)


def union_ontology_matches(star: Star, ontology_id: str) -> DataFrame:
    """One row per OLS request matching the ontology, with how it matched."""
    flags = ontology_flags(star, ontology_id).filter(F.col("by_path") | F.col("by_param"))
    how = (F.when(F.col("by_path") & F.col("by_param"), "both")
           .when(F.col("by_path"), "path").otherwise("parameter"))
    return flags.select(F.col("id").alias("request_id"), how.alias("matched_by"))


def search_stats(star: Star, resource_name: str, start_date=None, end_date=None, ontology_id=None,
                 country=None, endpoint=None, parameters=None) -> DataFrame:
    """Dispatch of the search form.

    ``OLS`` (any case) with an ontology runs the ontology search (endpoint and
    parameters ignored); ``ALL`` (any case) counts every resource; otherwise
    one resource by exact name.  Bad parameter JSON raises ``ValueError``.
    """
    if not resource_name:
        raise ValueError("resource_name is required")
    pairs = clean_parameters(parameters)
    if resource_name.upper() == ONTOLOGY_RESOURCE and ontology_id:
        return search_ontology(star, ontology_id, start_date, end_date, country)
    if is_all(resource_name):
        return search_all(star, start_date, end_date, country, endpoint, pairs)
    return search_resource(star, resource_name, start_date, end_date, country, endpoint, pairs)


def ontology_usage_counts(star: Star, start_date=None, end_date=None,
                          resource_name: str = ONTOLOGY_RESOURCE) -> DataFrame:
    """For every ontology seen, the distinct OLS requests naming it, in a date range.

    Candidates are the ``ontologyId`` values of OLS requests and the ontology
    names in OLS entity paths, case kept.  A candidate is searched lower-cased,
    as the ontology search does, so ``EFO`` and ``efo`` report the same count.
    Matches are found per endpoint (path words limited to candidate terms)
    and per parameter row, unioned per request and counted per term.
    """
    ols = resource_ids(star.resources, resource_name).select("resource_id")
    ols_requests = star.requests.join(ols, "resource_id", "left_semi")
    ols_params = (star.parameters.filter(F.col("param_name") == ONTOLOGY_PARAM)
                  .join(ols_requests.select(F.col("id").alias("request_id"), "request_date"),
                        ["request_id", "request_date"], "left_semi"))
    ols_endpoints = star.endpoints.join(ols, "resource_id", "left_semi")
    candidates = (ols_params.select(F.col("param_value").alias("ontology_id"))
                  .unionByName(ols_endpoints.select(
                      F.regexp_extract("path", ONTOLOGY_PATH_PATTERN, 1).alias("ontology_id")))
                  .filter(F.col("ontology_id").isNotNull() & (F.col("ontology_id") != ""))
                  .distinct()
                  .withColumn("term", F.lower("ontology_id")))
    terms = candidates.select("term").distinct()

    in_range = filter_date_range(ols_requests, start_date, end_date)
    endpoint_terms = (ols_endpoints.select(F.col("id").alias("endpoint_id"),
                                           F.explode(F.array_distinct(path_words(F.col("path")))).alias("term"))
                      .join(terms, "term", "left_semi"))
    by_path = in_range.join(endpoint_terms, "endpoint_id").select("id", "request_date", "term")
    by_param = (ols_params.join(terms.withColumnRenamed("term", "param_value"), "param_value", "left_semi")
                .select(F.col("request_id").alias("id"), "request_date", F.col("param_value").alias("term"))
                .join(in_range.select("id", "request_date"), ["id", "request_date"], "left_semi"))
    per_term = (by_path.unionByName(by_param).distinct()
                .groupBy("term").agg(F.count(F.lit(1)).alias("requests")))
    return (candidates.join(per_term, "term", "left")
            .select("ontology_id", F.coalesce("requests", F.lit(0)).cast("long").alias("requests")))


def country_usage_by_resource(star: Star, start_date=None, end_date=None) -> DataFrame:
    """Requests per (resource, country) in a date range; null country is its own row.

    Aggregated on the keys first, names joined after, so the joins see one
    row per (resource, country) instead of one per request.
    """
    req = filter_date_range(star.requests, start_date, end_date)
    counts = req.groupBy("resource_id", "country_id").agg(F.count(F.lit(1)).alias("requests"))
    res = broadcast_if_small(star.resources.select(F.col("id").alias("resource_id"),
                                                   F.col("name").alias("resource")))
    cty = broadcast_if_small(star.countries.select(F.col("id").alias("country_id"),
                                                   F.col("name").alias("country")))
    return (counts.join(res, "resource_id").join(cty, "country_id", "left")
            .select("resource", "country", "requests"))


def search_requests(requests: DataFrame, resource_name: str, start_date=None, end_date=None,
                    country=None, endpoint=None, parameters=None) -> DataFrame:
    """The resource search over canonical requests (names and a parameter map per row).

    Same rules as ``search_resource``/``search_all``: exact resource name (or
    ``ALL``), inclusive dates, exact country (empty or ``ALL`` disables it),
    endpoint as a LIKE prefix, and every parameter pair equal.  On this form
    each filter is a column predicate of one scan, so dates and resource
    prune a partitioned table and the count is partial per task.
    """
    from hitlens.operators.filters import country_disabled, like_prefix

    out = requests
    label = "ALL" if is_all(resource_name) else resource_name
    if not is_all(resource_name):
        out = out.filter(F.col("resource") == F.lit(resource_name))
    out = filter_date_range(out, start_date, end_date)
    if not country_disabled(country):
        out = out.filter(F.col("country") == F.lit(country))
    if endpoint:
        out = out.filter(F.col("endpoint").like(like_prefix(endpoint)))
    for name, value in clean_parameters(parameters).items():
        out = out.filter(F.try_element_at(F.col("parameters"), F.lit(name)) == F.lit(value))
    return _count(out, label)
