"""Parameter maps and their JSON text in the wide table.

The wide table stores parameters as JSON text written by different loaders,
so key order and escaping vary.  ``canonical_params`` gives one text per
JSON object (keys sorted, one escaping) so equal objects compare equal.
Values are parsed as ``variant`` to tell string values from numbers or
booleans, which a plain ``map<string,string>`` parse would blur.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _by_key(left: Column, right: Column) -> Column:
    return (F.when(left["key"] < right["key"], -1)
            .when(left["key"] > right["key"], 1)
            .otherwise(0))


def params_json(params) -> Column:
    """A ``map<string,string>`` as compact JSON with keys in ascending order."""
    m = _col(params)
    ordered = F.map_from_entries(F.array_sort(F.map_entries(m), _by_key))
    return F.coalesce(F.to_json(ordered), F.lit("{}"))


def typed_params(json_text) -> Column:
    """Top-level JSON object to ``map<string,variant>``; null if not an object."""
    return F.from_json(_col(json_text), "map<string,variant>")


def json_param(json_text, name: str) -> Column:
    """The string value of one top-level key, unescaped; ``''`` when absent.

    The name is matched exactly (dots are part of it, not a path).  Non-string
    values and texts that are not JSON objects give ``''``.
    """
    value = F.try_element_at(typed_params(json_text), F.lit(name))
    is_string = F.schema_of_variant(value) == F.lit("STRING")
    return F.coalesce(F.when(is_string, F.variant_get(value, "$", "string")), F.lit(""))


def _entries(typed: Column) -> Column:
    """The map's entries; of a name that the JSON text repeats, the first one, as ``json_param`` finds it."""
    none = F.array().cast("array<struct<key: string, value: variant>>")
    return F.aggregate(F.map_entries(typed), none, lambda seen, entry: F.when(
        F.exists(seen, lambda s: s["key"] == entry["key"]), seen).otherwise(F.concat(seen, F.array(entry))))


def string_param_entries(json_text) -> Column:
    """``array<struct<key,value>>`` of the string-valued top-level entries."""
    entries = _entries(typed_params(json_text))
    strings = F.filter(entries, lambda e: F.schema_of_variant(e["value"]) == F.lit("STRING"))
    return F.transform(strings, lambda e: F.struct(
        e["key"].alias("key"), F.variant_get(e["value"], "$", "string").alias("value")))


def canonical_params(json_text) -> Column:
    """One text per JSON object regardless of key order and escaping.

    Texts that are not JSON objects keep their own text behind a marker, so
    they only ever equal an identical text.
    """
    j = _col(json_text)
    typed = typed_params(j)
    ordered = F.map_from_entries(F.array_sort(_entries(typed), _by_key))
    return F.when(typed.isNotNull(), F.to_json(ordered)).otherwise(F.concat(F.lit("\u0000"), j))
