"""The staged-file reader over hand-written files of every supported shape."""

import json
import os

from hitlens.sources import staging
from hitlens.sources.staging import TREE_GLOB, read_staged, read_staging_day, read_staging_tree, write_staging


def hit(i, geo="France"):
    # made-up staged hit documents
    return {"_id": f"id{i}", "_index": "web", "fetched_at": "2025-03-02T01:00:00Z",
            "_source": {"@timestamp": f"2025-03-01T10:00:0{i}Z", "url.path": f"/p{i}?a=1",
                        "geo": {"country_name": geo} if geo is not None else None,
                        "destination.address": "main.example"}}


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_every_file_shape(spark, tmp_path):
    root = str(tmp_path / "staging")
    day = os.path.join(root, "2025", "03", "01", "APP")
    write(os.path.join(day, "lines.json"), "\n".join(json.dumps(hit(i)) for i in range(3)) + "\n")
    write(os.path.join(day, "array.json"), json.dumps([hit(3), hit(4)], indent=2))
    write(os.path.join(day, "one_line_array.json"), json.dumps([hit(5), hit(6)]))
    write(os.path.join(day, "object.json"), json.dumps(hit(7), indent=2))
    bad_geo = hit(8)
    bad_geo["_source"]["geo"] = "not an object"
    write(os.path.join(day, "mistyped.json"), json.dumps(bad_geo) + "\n" + json.dumps(hit(9)) + "\n")
    cut = "\n".join(json.dumps(hit(i)) for i in range(3))
    write(os.path.join(day, "cut.json"), cut[: len(cut) - 20])
    write(os.path.join(day, "cut_after_one.json"), cut[: cut.index("\n") + 30])
    write(os.path.join(day, "array_of_lines.json"), "[\n" + ",\n".join(json.dumps(hit(i)) for i in range(4)) + "\n]\n")
    write(os.path.join(day, "array_from_first_line.json"), "[" + ",\n".join(json.dumps(hit(i)) for i in range(2)) + "]")
    write(os.path.join(day, "cut_array.json"), "[\n" + ",\n".join(json.dumps(hit(i)) for i in range(4)))
    write(os.path.join(day, "broken.json"), '[{"_id": "x", "_sour')
    write(os.path.join(root, "2025", "xx", "01", "APP", "decoy.json"), json.dumps(hit(0)))
    write(os.path.join(day, "notes.txt"), json.dumps(hit(0)))
    write(os.path.join(root, "2025", "03", "01", "stray.json"), json.dumps(hit(0)))

    hits, unreadable = read_staged(spark, os.path.join(root, TREE_GLOB))
    got = {(os.path.basename(r.file_path), r.hit_id): r.country_name for r in hits.collect()}
    assert sorted(got) == sorted(
        [("lines.json", f"id{i}") for i in range(3)] + [("array.json", "id3"), ("array.json", "id4"),
         ("one_line_array.json", "id5"), ("one_line_array.json", "id6"), ("object.json", "id7"),
         ("mistyped.json", "id8"), ("mistyped.json", "id9")]
        + [("array_of_lines.json", f"id{i}") for i in range(4)] + [("array_from_first_line.json", f"id{i}") for i in range(2)])
    assert got[("mistyped.json", "id8")] is None and got[("mistyped.json", "id9")] == "France"
    assert sorted(os.path.basename(r.file_path) for r in unreadable.collect()) == [
        "broken.json", "cut.json", "cut_after_one.json", "cut_array.json"]

    tree, _ = read_staging_tree(spark, root)
    rows = tree.select("folder_date", "resource").distinct().collect()
    assert [(r.folder_date.isoformat(), r.resource) for r in rows] == [("2025-03-01", "APP")]
    missing, _ = read_staging_day(spark, root, "2025-03-02")
    assert missing.count() == 0 and "folder_date" in missing.columns


def test_full_partitions_are_written_where_they_are(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(staging, "MAX_HITS_PER_FILE", 10)
    # made-up hits: 15 of each of two resources in each of two partitions
    routed = spark.range(0, 60, 1, 2).selectExpr(
        "cast(id as string) as hit_id", "'web' as source", "'2025-03-01T10:00:00Z' as ts_text", "'/p' as url_path", "'France' as country_name",
        "'main.example' as host", "cast(null as string) as file_name", "timestamp'2025-03-02 01:00:00' as fetched_at", "if(id % 2 = 0, 'A', 'B') as resource")
    write_staging(routed, str(tmp_path / "staging"), "2025-03-01", str(tmp_path / "write"))
    files = {}
    for r in read_staging_tree(spark, str(tmp_path / "staging"))[0].collect():
        files.setdefault(r.file_path, []).append((int(r.hit_id), r.resource))
    assert sorted(hit for hits in files.values() for hit in hits) == [(i, "AB"[i % 2]) for i in range(60)]
    assert all(len(hits) <= 10 and len({i // 30 for i, _ in hits}) == 1 for hits in files.values())
