"""The wide table's event fingerprint.

A request is identified by resource, base endpoint (query removed), its
parameters as a JSON object and its instant; the country is not part of it.
``xxhash64`` skips null inputs, so nulls are replaced by a marker first to
keep ``(null, 'a')`` and ``('a', null)`` apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitlens.functions.params import canonical_params
from hitlens.functions.urls import endpoint_base

NULL_MARK = "\u0000null"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fingerprint_columns(resource="resource", endpoint="endpoint", parameters="parameters",
                        request_timestamp="request_timestamp") -> list[Column]:
    """The exact columns of the fingerprint, for grouping without hash collisions."""
    return [
        _col(resource).alias("fp_resource"),
        endpoint_base(endpoint).alias("fp_endpoint"),
        canonical_params(parameters).alias("fp_parameters"),
        _col(request_timestamp).alias("fp_timestamp"),
    ]


def event_id(resource="resource", endpoint="endpoint", parameters="parameters",
             request_timestamp="request_timestamp") -> Column:
    """A 64-bit fingerprint of resource, base endpoint, sorted parameters and instant."""
    parts = [
        F.coalesce(_col(resource), F.lit(NULL_MARK)),
        endpoint_base(endpoint),
        F.coalesce(canonical_params(parameters), F.lit(NULL_MARK)),
        F.coalesce(F.unix_micros(_col(request_timestamp)).cast("string"), F.lit(NULL_MARK)),
    ]
    return F.xxhash64(*parts)
