"""Copy requests into the wide reporting table and merge its duplicates.

Three feeds: the store's recent requests, the whole store (backfill) and one
day of staged files (which keep the query string in ``endpoint``).  Each
merges ``synced_at``-stamped rows per event fingerprint into the current
``WideTable``, the latest row winning.  Only months that get new rows are read
and rewritten.  No row cap and no paging: one job per sync.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.operators import filters, parsing, store, wide
from hitlens.session import checkpoint
from hitlens.sources.staging import read_staging_day, routed_from_staged
from hitlens.sources.stores import write_wide
from hitlens.sources.tables import Star
from hitlens.sources.wide_table import WideTable

log = logging.getLogger(__name__)

MERGED_COLUMNS = ["request_date", "request_timestamp", "resource", "endpoint", "country",
                  "parameters", "year", "month"]


@dataclass
class SyncResult:
    """The merged table (computed when it is used), rows copied, rows the table holds, hits rejected."""

    merged: DataFrame
    copied: int
    total: int
    rejected: int = 0


def _merge(table: WideTable, rows: DataFrame, rejected: int = 0) -> SyncResult:
    table.merge(rows)
    current = table.read()  # months that no sync has touched may still hold copies
    return SyncResult(wide.dedup_wide_latest(current).select(*MERGED_COLUMNS), rows.count(), current.count(), rejected)


def sync_store_to_wide(star: Star, table: WideTable, synced_at, days: int | None = None) -> SyncResult:
    """Copies store requests (the last ``days`` before ``synced_at``, or all) into the wide table.

    Requests are denormalised (endpoint without query, country or
    ``Unknown``, sorted parameter JSON), stamped ``synced_at`` and merged with
    the existing rows.  An empty selection writes nothing.
    """
    req = star.requests if days is None else filters.filter_since(star.requests, synced_at, days)
    result = _merge(table, checkpoint(wide.store_to_wide(store.denormalize_star(star, req), synced_at)))
    log.info("wide sync: %d rows copied, %d rows in the table", result.copied, result.total)
    return result


def sync_files_to_wide(spark: SparkSession, staging_root: str, table: WideTable, day, synced_at) -> SyncResult:
    """Loads one day's staged folder straight into the wide table and merges.

    Only ``YYYY/MM/DD`` of ``day`` is read.  Hits with bad timestamps are
    counted and left out; a missing day adds nothing.
    """
    staged, _ = read_staging_day(spark, staging_root, day)
    checked = checkpoint(parsing.with_validation(routed_from_staged(staged)))
    rejected = checked.filter(F.col("status") == "rejected").count()
    parsed = parsing.parse_requests(checked.filter(F.col("status") == "ok"))
    result = _merge(table, checkpoint(wide.wide_from_files(parsed, synced_at)), rejected)
    log.info("wide sync from files of %s: %d rows copied, %d hits rejected", day, result.copied, rejected)
    return result


def compact_wide_table(existing_wide: DataFrame, out_path: str) -> DataFrame:
    """Writes the merged wide table to a new location (year/month partitions) and reads it back."""
    merged = wide.dedup_wide_latest(existing_wide).select(*MERGED_COLUMNS)
    return write_wide(merged, out_path, mode="overwrite").select(*MERGED_COLUMNS)
