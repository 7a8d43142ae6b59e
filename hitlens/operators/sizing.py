"""Broadcast only what is proven small.

Dimension tables and routing rules are usually tiny, but nothing in the
schema bounds them.  Before a broadcast hint the row count is checked with a
bounded ``limit(n + 1).count()`` (it reads at most ``n + 1`` rows); above the
bound the caller takes its shuffle-based path instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a dimension (id, name) we are willing to ship to every executor.
MAX_BROADCAST_DIMENSION_ROWS = 200_000
# Routing rules are configuration; a few thousand at most in practice.
MAX_BROADCAST_RULES = 10_000


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_DIMENSION_ROWS) -> DataFrame:
    """``broadcast(df)`` when its row count is within the bound, else ``df`` unchanged."""
    return F.broadcast(df) if fits(df, max_rows) else df
