"""Jobs over the wide table and the load audit, by what must hold for their results."""

from pyspark.sql import functions as F

from hitlens.functions.params import json_param, string_param_entries
from hitlens.operators.wide import dedup_wide_latest
from hitlens.plans import jobs


def test_a_repeated_json_name_keeps_its_first_value(spark):
    rows = [('{"a":"1","a":"2","b":"3"}', "2025-01-02"), ('{"b":"3","a":"1"}', "2025-01-01")]
    table = spark.createDataFrame(rows, "parameters string, synced string").selectExpr(
        "date'2025-01-01' as request_date", "timestamp'2025-01-01 10:00:00' as request_timestamp", "'X' as resource", "'/p' as endpoint",
        "'France' as country", "parameters", "cast(synced as timestamp) as synced_at")
    merged = dedup_wide_latest(table).collect()
    assert len(merged) == 1 and merged[0].parameters == rows[0][0]
    found = table.select(json_param("parameters", "a").alias("a"), string_param_entries("parameters").alias("all")).collect()
    assert [(r.a, sorted(map(tuple, r["all"]))) for r in found] == [("1", [("a", "1"), ("b", "3")])] * 2


def test_approximate_summary_is_near_the_exact_one(spark, sf_small):
    exact = {r.resource: r for r in jobs.resource_summary(spark, sf_small).collect()}
    approx = {r.resource: r for r in jobs.resource_summary_approx(spark, sf_small).collect()}
    assert exact.keys() == approx.keys() and exact
    for name, row in exact.items():
        assert approx[name].requests == row.requests
        assert abs(approx[name].unique_endpoints - row.unique_endpoints) <= max(1, 0.1 * row.unique_endpoints)


def test_write_wide_keeps_every_row(spark, sf_tiny):
    written, table = jobs.write_wide(spark, sf_tiny), spark.read.parquet(f"{sf_tiny}/wide_requests.parquet")
    assert written.count() == table.count()
    months = written.groupBy("year", "month").count().join(
        table.groupBy(F.year("request_date").alias("year"), F.month("request_date").alias("month")).agg(F.count("*").alias("n")), ["year", "month"])
    assert months.where("count <> n").isEmpty() and months.count() > 1


def test_load_audit_adds_up(spark, sf_tiny):
    audit = jobs.load_audit(spark, sf_tiny).collect()
    assert audit and all(0 <= r.accepted <= r.total and r.files >= 1 for r in audit)
    assert sum(r.total for r in audit) == jobs.stage_hits(spark, sf_tiny).count()
