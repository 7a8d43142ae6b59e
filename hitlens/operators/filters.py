"""Predicates over the request store and the wide table.

Name arguments (country, resource) are resolved by filtering the small
dimension first and semi-joining its key into the requests, the Spark form of
a scalar ``(SELECT id FROM ... WHERE name = ?)`` lookup.  Path conditions are
evaluated once per endpoint (far fewer rows than requests) and joined in.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.functions.paths import path_words
from hitlens.functions.timestamps import days_before
from hitlens.operators.sizing import broadcast_if_small

REQUEST_COLUMNS = ["id", "request_date", "resource_id", "endpoint_id", "request_timestamp",
                   "country_id"]
ALL = "ALL"


def is_all(value) -> bool:
    """``ALL`` in any case disables a name filter."""
    return value is not None and str(value).upper() == ALL


def filter_date_range(requests: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Requests with ``start_date <= request_date <= end_date``; absent bounds are open."""
    out = requests
    if start_date is not None:
        out = out.filter(F.col("request_date") >= F.to_date(F.lit(str(start_date))))
    if end_date is not None:
        out = out.filter(F.col("request_date") <= F.to_date(F.lit(str(end_date))))
    return out


def country_disabled(country) -> bool:
    return country is None or country == "" or is_all(country)


def filter_country(requests: DataFrame, countries: DataFrame, country=None) -> DataFrame:
    """Requests from one country by exact name; null, empty or ``ALL`` keeps all.

    Unknown names match nothing and null ``country_id`` never matches.
    """
    if country_disabled(country):
        return requests
    ids = broadcast_if_small(countries.filter(F.col("name") == F.lit(country))
                             .select(F.col("id").alias("country_id")))
    return requests.join(ids, requests["country_id"] == ids["country_id"], "left_semi")


def resource_ids(resources: DataFrame, name: str) -> DataFrame:
    return broadcast_if_small(resources.filter(F.col("name") == F.lit(name))
                              .select(F.col("id").alias("resource_id"), F.col("name").alias("resource")))


def filter_resource(requests: DataFrame, resources: DataFrame, resource_name: str) -> DataFrame:
    """Requests of one resource by exact, case-sensitive name, with the name added.

    ``ALL`` in any case keeps every request.
    """
    if is_all(resource_name):
        named = broadcast_if_small(resources.select(F.col("id").alias("resource_id"),
                                                    F.col("name").alias("resource")))
    else:
        named = resource_ids(resources, resource_name)
    return requests.join(named, "resource_id")


def like_prefix(value: str) -> str:
    """``value%`` as a LIKE pattern that keeps ``%`` and ``_`` as wildcards.

    Backslashes are doubled so they stay literal (LIKE has no escape here).
    """
    return value.replace("\\", "\\\\") + "%"


def filter_endpoint_like(requests: DataFrame, endpoints: DataFrame, endpoint=None) -> DataFrame:
    """Requests whose endpoint path matches ``endpoint%`` under LIKE, with the path added.

    The pattern is applied to the endpoint dimension first; an empty or null
    value keeps every request.
    """
    eps = endpoints.select(F.col("id").alias("endpoint_id"), F.col("path").alias("endpoint_path"))
    if endpoint:
        eps = eps.filter(F.col("endpoint_path").like(like_prefix(endpoint)))
    return requests.join(eps, "endpoint_id")


def matching_parameter_requests(parameters: DataFrame, pairs: Mapping[str, str]) -> DataFrame:
    """``(request_id, request_date)`` of requests carrying every name/value pair.

    Only rows equal to one of the pairs are read; per request the number of
    distinct matched names must equal the number of pairs.
    """
    cond = None
    for name, value in pairs.items():
        c = (F.col("param_name") == F.lit(name)) & (F.col("param_value") == F.lit(value))
        cond = c if cond is None else cond | c
    return (parameters.filter(cond)
            .groupBy("request_id", "request_date")
            .agg(F.countDistinct("param_name").alias("_n"))
            .filter(F.col("_n") == len(pairs))
            .select("request_id", "request_date"))


def filter_params_all(requests: DataFrame, parameters: DataFrame,
                      pairs: Mapping[str, str] | None = None) -> DataFrame:
    """Requests with every given parameter name at exactly the given value."""
    if not pairs:
        return requests
    matched = matching_parameter_requests(parameters, pairs).select(
        F.col("request_id").alias("id"), "request_date")
    return requests.join(matched, ["id", "request_date"], "left_semi")


def path_condition(words, all_of: Iterable[str] = (), any_of: Iterable[str] = (),
                   none_of: Iterable[str] = (), prefix: Iterable[str] = ()):
    """Boolean column over an ``array<string>`` of path words."""
    cond = F.lit(True)
    for t in all_of or ():
        cond = cond & F.array_contains(words, t.lower())
    any_terms = [t.lower() for t in (any_of or ())]
    if any_terms:
        cond = cond & F.arrays_overlap(words, F.array(*[F.lit(t) for t in any_terms]))
    for t in none_of or ():
        cond = cond & ~F.array_contains(words, t.lower())
    for t in prefix or ():
        p = t.lower()
        cond = cond & F.exists(words, lambda w: w.startswith(p))
    return cond


def endpoints_matching_words(endpoints: DataFrame, **terms) -> DataFrame:
    """Endpoint ids and paths whose path words satisfy the conditions."""
    words = path_words(F.col("path"))
    return (endpoints.filter(path_condition(words, **terms))
            .select(F.col("id").alias("endpoint_id"), F.col("path").alias("endpoint_path")))


def filter_path_tokens(requests: DataFrame, endpoints: DataFrame, all_of=(), any_of=(), none_of=(),
                       prefix=()) -> DataFrame:
    """Requests whose endpoint path words meet all-of, any-of, none-of and prefix terms."""
    eps = endpoints_matching_words(endpoints, all_of=all_of, any_of=any_of, none_of=none_of,
                                   prefix=prefix)
    return requests.join(eps, "endpoint_id")


def match_ontology_param(requests: DataFrame, resources: DataFrame, parameters: DataFrame,
                         ontology_id: str, resource_name: str = "OLS",
                         param_name: str = "ontologyId") -> DataFrame:
    """Requests of the ontology resource whose ``ontologyId`` equals the (lower-cased) id."""
    oid = ontology_id.lower()
    ids = resource_ids(resources, resource_name).select("resource_id")
    hits = (parameters.filter((F.col("param_name") == param_name) & (F.col("param_value") == oid))
            .select(F.col("request_id").alias("id"), "request_date"))
    return (requests.join(ids, "resource_id", "left_semi")
            .join(hits, ["id", "request_date"], "left_semi"))


def filter_since(requests: DataFrame, as_of, days: int) -> DataFrame:
    """Requests with ``request_timestamp > as_of - days`` (strict, no upper bound)."""
    cutoff = F.to_timestamp(F.lit(str(as_of))) - F.expr(f"INTERVAL {int(days)} DAYS")
    return requests.filter(F.col("request_timestamp") > cutoff)


def filter_trailing_days(wide: DataFrame, as_of, days: int) -> DataFrame:
    """Wide rows dated ``as_of - days`` or later (``days + 1`` dates through ``as_of``)."""
    return wide.filter(F.col("request_date") >= days_before(as_of, days))
