"""The live request table: replays, restarts, late hits and instants in the future."""

import datetime as dt

from hitlens.streaming.live import add_first_copies, follow_requests, read_followed

SCHEMA = "hit_id string, resource string, request_timestamp timestamp, endpoint string, url_path string, country string, fetched_at timestamp"


def hit(name, day, fetched, endpoint="/a", url="/a?q=1", country="X"):
    return name, "APP", day, endpoint, url, country, fetched


def test_waves_with_replays_restarts_and_late_hits(spark, tmp_path):
    at = lambda day, hour=0: dt.datetime(2025, 3, 1) + dt.timedelta(days=day, hours=hour)  # made-up hits
    far = dt.datetime(9000, 1, 1)
    waves = [
        [hit("b", at(0), at(1), url="/a?q=2"), hit("a", at(0), at(1)), hit("f", far, at(1), "/future")],
        [hit("a2", at(0), at(5)), hit("c", at(4), at(5), country=None), hit("late", at(-9), at(5), "/old")],
        [],
        [hit("a3", at(0), at(20)), hit("c2", at(4), at(11)), hit("f2", far, at(20), "/future"), hit("d", at(19), at(20))],
        [hit("e", at(39), at(40)), hit("f3", far, at(40), "/future"), hit("late", at(-9), at(40), "/old")],
    ]
    inbox, root = str(tmp_path / "inbox"), str(tmp_path / "tables")
    for wave in waves:
        spark.createDataFrame(wave, SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        follow_requests(spark.readStream.schema(SCHEMA).parquet(inbox), root)
    found = read_followed(spark, root).collect()
    assert sorted(r.hit_id for r in found if r.target == "live") == ["a", "c", "d", "e", "f"]
    assert sorted(r.hit_id for r in found if r.target == "late") == ["a3", "late", "late"]
    assert next(r for r in found if r.hit_id == "a").parameters == {"q": "1"}


def test_hits_far_out_of_order_and_a_repeated_batch(spark, tmp_path):
    at = lambda day, hour=0: dt.datetime(2025, 3, 1) + dt.timedelta(days=day, hours=hour)  # made-up hits
    inbox, root = str(tmp_path / "inbox"), str(tmp_path / "tables")
    for wave in ([hit("new", at(60), at(60, 1))], [hit("old", at(0), at(1)), hit("old2", at(0), at(2)), hit("new2", at(60), at(61))]):
        spark.createDataFrame(wave, SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        follow_requests(spark.readStream.schema(SCHEMA).parquet(inbox), root)
    add_first_copies(spark.createDataFrame(wave, SCHEMA), 1, f"{root}/live")
    assert sorted((r.target, r.hit_id) for r in read_followed(spark, root).collect()) == [("live", "new"), ("live", "old")]
