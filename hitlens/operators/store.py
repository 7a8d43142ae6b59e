"""The relational request store: dimensions, keys, inserts and checks.

Store tables: ``resources(id, name)``, ``countries(id, name)``,
``endpoints(id, path, resource_id)``, ``requests(id, request_date,
resource_id, endpoint_id, request_timestamp, country_id)`` and
``parameters(id, request_id, request_date, param_name, param_value)``.

New keys follow the highest id in use (``numbering.NewIds``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlens.operators.numbering import NewIds
from hitlens.operators.parsing import REQUEST_KEY
from hitlens.operators.sizing import broadcast_if_small
from hitlens.sources.tables import Star

REQUEST_KEY_IDS = ["request_date", "request_timestamp", "endpoint_id", "resource_id"]


def empty_params() -> Column:
    """An empty ``map<string,string>``."""
    return F.expr("cast(map() as map<string,string>)")


def new_names(dim: DataFrame, names: DataFrame, skip_blank: bool = False,
              ids: NewIds | None = None) -> DataFrame:
    """Rows ``(id, name)`` for the incoming names not in ``dim`` yet.

    Names compare exactly.  With ``skip_blank`` null and empty names are not
    added (countries).  New ids are above those in ``dim``, or come from ``ids``
    when given (no stored id is read then).
    """
    incoming = names.select("name").filter(F.col("name").isNotNull())
    if skip_blank:
        incoming = incoming.filter(F.col("name") != "")
    new = incoming.distinct().join(dim.select("name"), "name", "left_anti")
    return (ids or NewIds.above(dim)).number(new).select("id", "name")


def upsert_names(dim: DataFrame, names: DataFrame, skip_blank: bool = False,
                 ids: NewIds | None = None) -> DataFrame:
    """Get-or-create by name: existing rows stay, new names get new ids."""
    return dim.select("id", "name").unionByName(new_names(dim, names, skip_blank, ids))


def new_endpoints(dim: DataFrame, pairs: DataFrame, ids: NewIds | None = None) -> DataFrame:
    """Rows ``(id, path, resource_id)`` for incoming pairs not in ``dim`` yet.

    ``pairs`` has ``path`` and ``resource_id``; ``''`` is a valid path.  The
    endpoint table grows with the data, so nothing here is broadcast.
    """
    incoming = pairs.select("path", "resource_id").filter(
        F.col("path").isNotNull() & F.col("resource_id").isNotNull())
    new = incoming.distinct().join(dim.select("path", "resource_id"), ["path", "resource_id"], "left_anti")
    return (ids or NewIds.above(dim)).number(new).select(
        "id", "path", "resource_id")


def upsert_endpoints(dim: DataFrame, pairs: DataFrame, ids: NewIds | None = None) -> DataFrame:
    """Get-or-create endpoints per (path, resource_id); existing ids stay."""
    return dim.select("id", "path", "resource_id").unionByName(new_endpoints(dim, pairs, ids))


def resolve_keys(parsed: DataFrame, resources: DataFrame, endpoints: DataFrame,
                 countries: DataFrame) -> DataFrame:
    """Swap resource, endpoint and country names for store keys.

    Rows whose resource or (endpoint, resource) has no key drop out; the
    country key is null when the country is null or unknown.  Resources and
    countries are broadcast after a size check; endpoints grow with the data
    and are joined by shuffle (or broadcast by adaptive execution when small).
    """
    res = broadcast_if_small(resources.select(F.col("id").alias("resource_id"),
                                              F.col("name").alias("resource")))
    eps = endpoints.select(F.col("id").alias("endpoint_id"), F.col("path").alias("endpoint"),
                           "resource_id")
    cty = broadcast_if_small(countries.select(F.col("id").alias("country_id"),
                                              F.col("name").alias("country")))
    return (parsed.join(res, "resource")
            .join(eps, ["endpoint", "resource_id"])
            .join(cty, "country", "left"))


def lookup_name_to_id(dim: DataFrame, dimension: str, name: str) -> DataFrame:
    """The key of one name in a dimension; no row when unknown."""
    return (dim.filter(F.col("name") == F.lit(name))
            .select(F.lit(dimension).alias("dimension"), "name", "id"))


def new_request_rows(batch: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``batch`` whose ``key`` matches no stored row.

    The stored side is first narrowed to the batch's dates, so a
    date-partitioned store only reads the partitions the batch touches
    (dynamic partition pruning); the anti-join then shuffles on the key.
    """
    dates = broadcast_if_small(batch.select("request_date").distinct())
    touched = stored.select(*key).join(dates, "request_date", "left_semi")
    return batch.join(touched, key, "left_anti")


def insert_new_requests(keyed_batch: DataFrame, stored_requests: DataFrame) -> DataFrame:
    """Keyed requests whose natural key (date, instant, endpoint_id, resource_id) is not stored."""
    return new_request_rows(keyed_batch, stored_requests, REQUEST_KEY_IDS)


def explode_parameters(requests: DataFrame) -> DataFrame:
    """One row per parameter of each request (natural key kept); none gives no row."""
    return requests.select(*[c for c in REQUEST_KEY],
                           F.explode("parameters").alias("param_name", "param_value")
                           ).select("request_date", "request_timestamp", "resource", "endpoint",
                                    "param_name", "param_value")


def fold_parameters(parameters: DataFrame) -> DataFrame:
    """Parameter rows to one map per (request_id, request_date).

    A name given twice keeps the value of the row with the smaller id.  The
    choice per (request, name) is a partial aggregate, so repeated rows are
    combined before any shuffle and one request's names spread over tasks;
    the per-request list then holds one entry per distinct name.
    """
    per_name = parameters.groupBy("request_id", "request_date", "param_name").agg(
        F.min_by("param_value", "id").alias("param_value"))
    return per_name.groupBy("request_id", "request_date").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(
            F.col("param_name").alias("key"), F.col("param_value").alias("value"))))).alias("parameters"))


def collect_parameters(requests: DataFrame, parameters: DataFrame) -> DataFrame:
    """One map of parameters per stored request; requests without any get ``{}``."""
    folded = fold_parameters(parameters)
    req = requests.select(F.col("id").alias("request_id"), "request_date")
    return (req.join(folded, ["request_id", "request_date"], "left")
            .select("request_id", "request_date",
                    F.coalesce("parameters", empty_params()).alias("parameters")))


def denormalize_star(star: Star, requests: DataFrame | None = None) -> DataFrame:
    """Each stored request with resource, endpoint and country names and a parameter map.

    Left joins throughout, so no request is lost for lacking a country,
    parameters or even a dimension row.  ``requests`` may be a filtered
    subset of the store's requests.
    """
    req = star.requests if requests is None else requests
    res = broadcast_if_small(star.resources.select(F.col("id").alias("resource_id"),
                                                   F.col("name").alias("resource")))
    cty = broadcast_if_small(star.countries.select(F.col("id").alias("country_id"),
                                                   F.col("name").alias("country")))
    eps = star.endpoints.select(F.col("id").alias("endpoint_id"), F.col("path").alias("endpoint"))
    parameters = star.parameters
    if requests is not None:
        parameters = parameters.join(req.select(F.col("id").alias("request_id"), "request_date"), ["request_id", "request_date"], "left_semi")
    folded = fold_parameters(parameters)
    out = (req.select(F.col("id").alias("request_id"), "request_date", "request_timestamp",
                      "resource_id", "endpoint_id", "country_id")
           .join(folded, ["request_id", "request_date"], "left")
           .join(eps, "endpoint_id", "left")
           .join(res, "resource_id", "left")
           .join(cty, "country_id", "left"))
    return out.select("request_id", "request_date", "request_timestamp", "resource", "endpoint",
                      "country", F.coalesce("parameters", empty_params()).alias("parameters"))


def _extra_rows(df: DataFrame, key: list[str], rule: str) -> DataFrame:
    return (df.groupBy(*key).count()
            .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("violations"))
            .select(F.lit(rule).alias("rule"), "violations"))


def _count_rows(df: DataFrame, rule: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
        F.lit(rule).alias("rule"), "violations")


def check_constraints(star: Star) -> DataFrame:
    """One row per store rule with its violation count, zeros included.

    Length rules count characters; uniqueness rules count rows beyond the
    first per key; foreign-key rules count rows pointing nowhere;
    ``endpoint_resource_match`` counts requests whose resource differs from
    their endpoint's.
    """
    res, eps, cty, req, par = (star.resources, star.endpoints, star.countries,
                               star.requests, star.parameters)
    lengths = [
        _count_rows(res.filter(F.length("name") > 100), "resource_name_length"),
        _count_rows(cty.filter(F.length("name") > 255), "country_name_length"),
        _count_rows(par.filter(F.length("param_name") > 100), "param_name_length"),
    ]
    unique = [
        _extra_rows(res, ["name"], "resource_name_unique"),
        _extra_rows(cty, ["name"], "country_name_unique"),
        _extra_rows(eps, ["path", "resource_id"], "endpoint_unique"),
        _extra_rows(req, ["request_date", "request_timestamp", "endpoint_id", "resource_id"],
                    "request_unique"),
    ]
    # Request-level key rules in one pass over the requests: left joins to the
    # dimensions (one row per id), then one aggregate of flags.
    res_ids = broadcast_if_small(res.select(F.col("id").alias("resource_id"), F.lit(True).alias("_res"))
                                 .dropDuplicates(["resource_id"]))
    cty_ids = broadcast_if_small(cty.select(F.col("id").alias("country_id"), F.lit(True).alias("_cty"))
                                 .dropDuplicates(["country_id"]))
    ep_res = (eps.groupBy(F.col("id").alias("endpoint_id"))
              .agg(F.min("resource_id").alias("_ep_resource"), F.max("resource_id").alias("_ep_resource_max")))
    flags = (req.select("resource_id", "endpoint_id", "country_id")
             .join(ep_res, "endpoint_id", "left")
             .join(res_ids, "resource_id", "left")
             .join(cty_ids, "country_id", "left")
             .agg(F.count_if(F.col("_res").isNull()).alias("request_resource_fk"),
                  F.count_if(F.col("_ep_resource").isNull()).alias("request_endpoint_fk"),
                  F.count_if(F.col("country_id").isNotNull() & F.col("_cty").isNull()).alias("request_country_fk"),
                  F.count_if(F.col("_ep_resource").isNotNull()
                             & ((F.col("_ep_resource") != F.col("resource_id"))
                                | (F.col("_ep_resource_max") != F.col("resource_id")))).alias("endpoint_resource_match")))
    request_rules = flags.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).cast("long").alias("violations"))
        for name in ("request_resource_fk", "request_endpoint_fk", "request_country_fk",
                     "endpoint_resource_match")])).alias("r")).select("r.rule", "r.violations")
    foreign = [
        request_rules,
        _count_rows(eps.join(res_ids.select("resource_id"), "resource_id", "left_anti"), "endpoint_resource_fk"),
        _count_rows(par.join(req.select(F.col("id").alias("request_id"), "request_date"),
                             ["request_id", "request_date"], "left_anti"), "parameter_request_fk"),
    ]
    out = None
    for part in lengths + unique + foreign:
        out = part if out is None else out.unionByName(part)
    return out
