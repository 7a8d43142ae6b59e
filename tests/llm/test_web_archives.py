import hashlib

from hitlens.llm import web_archives
from hitlens.llm.web_archives import page_archives, read_archives, records, write_archives


def test_round_trip_with_long_repeated_and_odd_payloads(spark, tmp_path):
    long = "é<p>\r\n\r\nWARC/1.1\r\n" * 200_000  # several chunks, and text that looks like a record
    pages = [(1, "http://a.example/x y", long), (2, None, None), (3, "u", "x" * 1000), (9, "u", "x" * 1000), (5, "u", "x" * 1000), (6, "u", "y" * 999), (7, "u", "y" * 999),
             (8, "", ""), (10, "u", long), (11, "u", "\r\n" * 3), (None, "u", "lone")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    chunks = read_archives(write_archives(records(table), f"file://{tmp_path}/archives"))
    found = {}
    for r in chunks.orderBy("page_id", "chunk").collect():
        found.setdefault(r.page_id, []).append(r)
    payload = {page: (html or "").encode() for page, _, html in pages}
    for page, parts in found.items():
        assert [p.chunk for p in parts] == list(range(len(parts))) and [p.last for p in parts] == [False] * (len(parts) - 1) + [True]
        assert parts[-1].bytes_so_far == len(payload[page]) and parts[-1].digest_so_far == hashlib.sha1(payload[page]).hexdigest()
        if parts[0].record_type == "response":
            assert b"".join(p.data for p in parts) == payload[page] and all(len(p.data) <= web_archives.CHUNK_BYTES for p in parts)
    assert {p: (r[0].record_type, r[0].refers_to) for p, r in found.items() if r[0].record_type == "revisit"} == {1: ("revisit", 10), 3: ("revisit", 9), 5: ("revisit", 9)}
    assert len(found) == len(pages) and len(found[10]) > 3 and found[1][0].url == "http://a.example/xy"


def test_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(records(empty), str(tmp_path))).collect() == []


def test_whole_table(spark, sf_tiny):
    found = page_archives(spark, sf_tiny).toPandas()
    assert found.page_id.is_unique and len(found) == spark.read.parquet(f"{sf_tiny}/pages.parquet").count()
