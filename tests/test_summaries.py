"""Daily summaries against exact counts over the requests themselves."""

import datetime as dt

from pyspark.sql import functions as F

from hitlens import schemas
from hitlens.operators import reports, wide
from hitlens.plans import jobs, summaries
from hitlens.sources.tables import read_table


def exact_history(merged, days):
    last = merged.agg(F.max("request_date")).first()[0]
    spread = merged.withColumn("as_of", F.explode(F.sequence("request_date", F.least(F.date_add("request_date", days), F.lit(last)))))
    return spread.groupBy("resource", "as_of").agg(F.count("*"), F.countDistinct("endpoint"), F.countDistinct("country"))


def test_history_is_close_to_exact_counts(spark, sf_small):
    found = {(r.resource, r.as_of): r[2:] for r in jobs.summary_history(spark, sf_small).collect()}
    merged = wide.dedup_wide_latest(read_table(spark, sf_small, "wide_requests"))
    want = {(r.resource, r.as_of): r[2:] for r in exact_history(merged, 7).collect()}
    assert found.keys() == want.keys() and all(found[k][0] == want[k][0] for k in want)
    for column in (1, 2):
        close = sum(abs(found[k][column] - want[k][column]) <= 0.05 * want[k][column] for k in want)
        assert close >= 0.95 * len(want)


def made_up_rows(spark, rows):
    instant = dt.datetime(2025, 3, 1)
    return spark.createDataFrame([(dt.date(2025, 3, day), instant, resource, endpoint, country, "{}", instant) for day, resource, endpoint, country in rows], schemas.WIDE_REQUESTS)


def test_new_requests_change_only_their_dates(spark, tmp_path):
    path = str(tmp_path / "daily")
    first = [(1, "A", "/x", "P"), (1, "A", "", "P"), (2, "A", "/x", "Q"), (9, "A", "/y", "P"), (9, "B", "", "Unknown")]
    daily = summaries.write_daily_summaries(made_up_rows(spark, first), path)
    files = set(daily.inputFiles())
    assert {tuple(r) for r in summaries.period_summary(daily, "2025-03-01", "2025-03-02").collect()} == {("A", 3, 2, 2)}
    history = {(r.resource, r.as_of.day): tuple(r)[2:] for r in summaries.summary_history(daily, 7).collect()}
    assert history["A", 1] == (2, 2, 1) and history["A", 8] == (3, 2, 2) and history["A", 9] == (2, 2, 2) and history["B", 9] == (1, 1, 1)
    assert len(history) == 10

    daily = summaries.write_daily_summaries(made_up_rows(spark, [first[2], (2, "A", "/z", "Q")]), path)
    assert {f.split("request_date=")[1][:10] for f in files ^ set(daily.inputFiles())} == {"2025-03-02"}
    assert {tuple(r) for r in summaries.period_summary(daily, "2025-03-01", "2025-03-09").collect()} == {("A", 5, 4, 2), ("B", 1, 1, 1)}


def test_no_requests_give_no_history(spark, tmp_path):
    daily = summaries.write_daily_summaries(made_up_rows(spark, []), str(tmp_path / "daily"))
    assert summaries.summary_history(daily).isEmpty()


def test_earliest_requests_over_days_minutes_and_ties(spark):
    start = dt.datetime(2025, 1, 1)
    seconds = [0, 1, 1, 30, 61, 62, 62, 62, 3600, 90_000, 90_000, 200_000]
    rows = [(len(seconds) - i, start + dt.timedelta(seconds=s)) for i, s in enumerate(seconds)] + [(99, None)]
    requests = spark.createDataFrame(rows, "id long, request_timestamp timestamp")
    want = sorted((t, i) for i, t in rows if t and t > start)
    for n in (1, 2, 6, 9, 50):
        found = [tuple(r) for r in reports.earliest_since(requests, start, n).collect()]
        assert found == [(rank, i, t) for rank, (t, i) in enumerate(want[:n], 1)]
    assert reports.earliest_since(requests, "2026-01-01 00:00:00", 5).collect() == []
