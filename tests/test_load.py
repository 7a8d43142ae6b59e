"""Export, staging round trip, batch load and syncs over the sf0.001 tables."""

import os

import pytest
from pyspark.sql import functions as F

from hitlens.operators import filters, parsing, routing, store, wide
from hitlens.plans import jobs, load, sync
from hitlens.session import checkpoint, fresh_dir
from hitlens.sources.staging import read_staging_tree
from hitlens.sources.stores import RequestStore
from hitlens.sources.tables import read_star, read_table
from hitlens.sources.wide_table import WideTable

KEY = ["request_date", "request_timestamp", "resource", "endpoint"]


@pytest.fixture(scope="module")
def loaded(spark, sf_tiny):
    work = fresh_dir(spark, "test-load")
    export = jobs._export_full_span(spark, sf_tiny, work)
    target = RequestStore(spark, os.path.join(work, "store"), base=read_star(spark, sf_tiny))
    first = load.load_staged_requests(spark, os.path.join(work, "staging"), target,
                                      os.path.join(work, "quarantine"))
    return work, export, target, first


def keyset(df):
    return {tuple(r) for r in df.select(*KEY).collect()}


def test_staging_round_trip(spark, loaded):
    work, export, _, _ = loaded
    staged, unreadable = read_staging_tree(spark, os.path.join(work, "staging"))
    cols = ["hit_id", "resource", "ts_text", "host", "url_path", "file_name", "country_name"]
    assert sorted(map(tuple, staged.select(*cols).collect()), key=repr) == sorted(
        map(tuple, export.routed.select(*cols).collect()), key=repr)
    assert unreadable.count() == 0
    per_file = staged.groupBy("file_path").count().agg(F.max("count")).first()[0]
    assert per_file <= 50_000


def test_store_after_load(spark, sf_tiny, loaded):
    _, export, target, _ = loaded
    base = read_star(spark, sf_tiny)
    stored = store.denormalize_star(base)
    survivors = parsing.dedup_requests(parsing.parse_requests(export.routed.drop("window_start")))
    after = load.canonical_requests(target)
    rows = after.collect()
    assert len(rows) == len({tuple(r[k] for k in KEY) for r in rows})
    assert keyset(after) == keyset(stored) | keyset(survivors)
    cols = KEY + ["country"]
    assert {tuple(r) for r in stored.select(*cols).collect()} <= {tuple(r) for r in after.select(*cols).collect()}
    ids = target.star().requests.select("id")
    assert ids.count() == ids.distinct().count()
    pids = target.star().parameters.select("id")
    assert pids.count() == pids.distinct().count()
    star = target.star()
    for dim in (star.resources, star.endpoints, star.countries):
        assert dim.count() == dim.select("id").distinct().count()
    names = star.endpoints.select("path", "resource_id")
    assert names.count() == names.distinct().count()


def test_new_requests_keep_all_parameters(spark, loaded):
    _, export, target, first = loaded
    added = first.added
    exploded = store.explode_parameters(added).count()
    assert exploded == target.own_table("parameters").count()


def test_reload_adds_nothing(spark, loaded):
    work, _, target, _ = loaded
    before = load.canonical_requests(target).count()
    again = load.load_staged_requests(spark, os.path.join(work, "staging"), target,
                                      os.path.join(work, "quarantine"))
    assert again.added.count() == 0
    assert load.canonical_requests(target).count() == before


def test_sync_all_and_compaction(spark, sf_tiny):
    star = read_star(spark, sf_tiny)
    existing = read_table(spark, sf_tiny, "wide_requests")
    out = fresh_dir(spark, "test-wide")
    table = WideTable(spark, out)
    table.overwrite(existing)
    result = sync.sync_store_to_wide(star, table, "2025-07-01 00:00:00")
    merged = result.merged
    assert result.copied == star.requests.count()
    fingerprints = merged.select(wide.fingerprint_columns()).distinct().count()
    assert fingerprints == merged.count()
    compacted = sync.compact_wide_table(existing, fresh_dir(spark, "test-compact"))
    assert compacted.count() == wide.dedup_wide_latest(existing).count()


def test_route_counts_add_up(spark, sf_tiny):
    web, ftp, rules = (read_table(spark, sf_tiny, n) for n in ("web_hits", "ftp_hits", "routing_rules"))
    routed = routing.route_hits(web, ftp, rules)
    counts = routing.route_hit_counts(routing.route_hits_with_patterns(web, ftp, rules), rules)
    total = counts.filter(F.col("resource").isNull()).first().hits
    per_resource = counts.filter(F.col("resource").isNotNull() & F.col("pattern").isNull()).agg(
        F.sum("hits")).first()[0]
    assert total == routed.count() == per_resource


def test_a_row_dated_in_another_month_is_replaced(spark, tmp_path):
    import datetime as dt

    from hitlens import schemas

    t = dt.datetime(2025, 3, 31, 23, 0, 0)
    row = lambda date, country, synced: (date, t, "APP", "/a", country, "{}", synced)
    table = WideTable(spark, str(tmp_path / "wide"))
    # made-up wide rows: the old copy is dated in March, the new one in April
    table.overwrite(spark.createDataFrame([row(dt.date(2025, 3, 31), "X", dt.datetime(2025, 4, 1))], schemas.WIDE_REQUESTS))
    new = spark.createDataFrame([row(dt.date(2025, 4, 1), "Y", dt.datetime(2025, 5, 1))], schemas.WIDE_REQUESTS)
    assert table.merge(new) == [202503]
    assert [(r.request_date, r.country) for r in table.read().collect()] == [(dt.date(2025, 4, 1), "Y")]


def test_syncs_follow_each_other_and_leave_other_months(spark, sf_tiny, tmp_path):
    existing = read_table(spark, sf_tiny, "wide_requests")
    star, table = read_star(spark, sf_tiny), WideTable(spark, str(tmp_path / "wide"))
    table.overwrite(existing)
    before = set(table.read().inputFiles())
    for day in ("2025-06-30 00:00:00", "2025-07-01 00:00:00"):
        result = sync.sync_store_to_wide(star, table, day, 3)
        assert result.copied > 0
    assert {f.split("instant_month=")[1][:6] for f in before ^ set(table.read().inputFiles())} == {"202506"}

    # the same rows merged in one go
    copies = [wide.store_to_wide(store.denormalize_star(star, filters.filter_since(star.requests, day, 3)), day)
              for day in ("2025-06-30 00:00:00", "2025-07-01 00:00:00")]
    once = wide.dedup_wide_latest(existing.unionByName(copies[0]).unionByName(copies[1])).select(*sync.MERGED_COLUMNS)
    assert result.merged.exceptAll(once).isEmpty() and once.exceptAll(result.merged).isEmpty()
    count = table.read().count()
    assert sync.sync_store_to_wide(star, table, "2030-01-01 00:00:00", 1).copied == 0
    assert table.read().count() == count


def test_one_day_of_files_joins_the_wide_table(spark, sf_tiny):
    merged = jobs.sync_files_to_wide(spark, sf_tiny)
    before = wide.dedup_wide_latest(read_table(spark, sf_tiny, "wide_requests"))
    assert merged.count() > 0 and merged.where("request_date < '2025-06-01'").count() == before.where("request_date < '2025-06-01'").count()
    assert merged.count() == merged.select(wide.fingerprint_columns()).distinct().count()


def test_load_looks_known_files_up_and_moves_no_decoded_parameters(spark, loaded, sf_tiny, tmp_path, monkeypatch):
    saved = []

    def noted(df):
        saved.append((df.columns, df._jdf.queryExecution().executedPlan().toString()))
        return checkpoint(df)

    monkeypatch.setattr(load, "checkpoint", noted)
    staged, _ = read_staging_tree(spark, os.path.join(loaded[0], "staging"))
    again = load.merge_staged(staged, RequestStore(spark, str(tmp_path / "store"), base=read_star(spark, sf_tiny)), "again", str(tmp_path / "quarantine"))
    assert len(saved) == 3
    for columns, plan in saved:
        assert "parameters" not in columns
        assert "SortMergeJoin [file_path" not in plan  # known files are looked up where the hits are
    assert keyset(again.added) == keyset(loaded[3].added)
