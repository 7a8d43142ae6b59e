"""Reports of what routing and loads have missed, over made-up rows."""

import datetime as dt

from hitlens import schemas
from hitlens.operators import reports, routing


def made_up_hits(spark):
    web = [("w1", "Main.example", "/app/x?q=/a/b"), ("w2", "main.example", "/other/deep/page?x"), ("w2", "MAIN.example", "/other/deep/page"),
           ("w3", None, "/other/deep"), ("w4", "main.example", None), ("w5", "whole.example", None), ("w6", "main.example", "short")]
    ftp = [("f1", "/pub/databases/gwas/a/b.txt"), ("f2", "/mirror/of/pub/databases/gwas_old"), ("f3", "/pub/other/set/one/b.txt"), ("f4", None), ("f5", "readme")]
    hits = lambda rows, columns: spark.createDataFrame(rows, columns).selectExpr("*", "'2025-01-01T00:00:00Z' as ts_text", "'x' as country_name", "timestamp'2025-01-02' as fetched_at")
    rules = spark.createDataFrame([("APP", "main.example", "/app/"), ("ALL", "WHOLE.example", "/*"), ("GWAS", "ftp.example", "/pub/databases/gwas*")],
                                  "resource_name string, destination_host string, pattern string")
    return hits(web, "hit_id string, host string, url_path string"), hits(ftp, "hit_id string, file_name string").selectExpr("*", "'h' as host", "'/z' as url_path"), rules


def test_unrouted_traffic_with_and_without_broadcast(spark):
    want = {("web", "main.example", "/other/", 1), ("web", None, "/other/", 1), ("web", "main.example", None, 1), ("web", "main.example", "short", 1),
            ("ftp", None, "/pub/other/set/", 1), ("ftp", None, None, 1), ("ftp", None, "readme", 1)}
    for limit in (10, 0):
        assert {tuple(r) for r in routing.unrouted_traffic(*made_up_hits(spark), limit=limit).collect()} == want
    web, ftp, rules = made_up_hits(spark)
    assert routing.unrouted_hits(web, ftp, rules.limit(0)).count() == web.count() + ftp.count()


def test_missing_days(spark):
    resources = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "id long, name string")
    dates = {1: [1, 2, 2, 5, 9], 2: range(1, 10)}
    rows = [(i, dt.date(2025, 3, day), r, 1, dt.datetime(2025, 3, day), None) for r, days in dates.items() for i, day in enumerate(days)]
    found = reports.missing_days(spark.createDataFrame(rows, schemas.STAR_REQUESTS), resources)
    assert sorted((r.resource, r.first_day.day, r.last_day.day, r.days) for r in found.collect()) == [("A", 3, 4, 2), ("A", 6, 8, 3), ("C", 1, 9, 9)]
    assert reports.missing_days(spark.createDataFrame([], schemas.STAR_REQUESTS), resources).collect() == []


def test_nested_configuration_gives_flat_rules(spark, tmp_path):
    (tmp_path / "routing.json").write_text('{"resources": [{"name": "A", "destination-host": "a.example", "endpoints": ["/x/", "/pub/databases/a*"]}, {"name": "B", "destination-host": "b.example", "endpoints": []}]}')
    rules = routing.flatten_config(spark.read.json(str(tmp_path / "routing.json")))
    assert [tuple(r)[:4] for r in routing.rules_table(rules).collect()] == [("A", "a.example", "/x/", "prefix"), ("A", "a.example", "/pub/databases/a*", "ftp")]
