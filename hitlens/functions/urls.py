"""URL helpers: the endpoint of a URL path and its query parameters.

``parse_url``/``str_to_map`` are unusable on raw log paths (they throw on
spaces and repeated names and do not decode), so the query string is split
with higher-order functions and each side is decoded with ``try_url_decode``.
A ``%`` that does not start a two-digit hex escape is kept literally by
escaping it to ``%25`` before decoding; invalid UTF-8 decodes to U+FFFD.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A '%' not followed by two hex digits is text, not an escape.
LONE_PERCENT = r"%(?![0-9A-Fa-f]{2})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def endpoint_base(url) -> Column:
    """Text before the first ``?``; the whole value without one; ``''`` for null."""
    return F.substring_index(F.coalesce(_col(url), F.lit("")), "?", 1)


def query_string(url) -> Column:
    """Text after the first ``?``, or ``''`` when there is none."""
    u = F.coalesce(_col(url), F.lit(""))
    pos = F.instr(u, "?")
    return F.when(pos > 0, u.substr(pos + 1, F.length(u))).otherwise(F.lit(""))


def decode_component(text) -> Column:
    """Form decoding: ``+`` is a space, ``%XY`` a byte, other ``%`` literal."""
    t = _col(text)
    return F.coalesce(F.try_url_decode(F.regexp_replace(t, LONE_PERCENT, "%25")), t)


def query_params(url) -> Column:
    """Query string to ``map<string,string>``.

    Splits on ``&`` only, splits each piece at its first ``=``, drops pieces
    without ``=`` or with an empty value, decodes both sides and keeps the
    first value of a repeated (decoded) name.
    """
    pieces = F.split(query_string(url), "&")
    kept = F.filter(pieces, lambda p: (F.instr(p, "=") > 0) & (F.instr(p, "=") < F.length(p)))
    entries = F.transform(
        kept,
        lambda p: F.struct(
            decode_component(F.substring_index(p, "=", 1)).alias("key"),
            decode_component(p.substr(F.instr(p, "=") + 1, F.length(p))).alias("value"),
        ),
    )
    # Fold left, keeping an entry only if its name is not taken yet; the fold
    # reads only its accumulator, so each piece is decoded once.
    empty = F.expr("cast(array() as array<struct<key:string,value:string>>)")
    first = F.aggregate(
        entries, empty,
        lambda acc, e: F.when(F.exists(acc, lambda a: a["key"] == e["key"]), acc)
        .otherwise(F.array_append(acc, e)))
    return F.map_from_entries(first)
