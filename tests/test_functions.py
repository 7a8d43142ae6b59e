"""Scalar column functions on hand-written rows, including odd inputs."""

import datetime as dt
from urllib.parse import parse_qs

import pytest
from pyspark.sql import functions as F

from hitlens.functions import (
    canonical_params,
    date_parts,
    endpoint_base,
    event_id,
    json_param,
    ontology_id,
    params_json,
    parse_timestamp,
    path_words,
    phrase_text,
    query_params,
    to_millis,
)

QUERY_CASES = [
    ("/p?a=1&a=2", {"a": "1"}),
    ("/p?%61=1&a=2", {"a": "1"}),
    ("/p?a=&a=2&b", {"a": "2"}),
    ("/p?q=a+b%20c", {"q": "a b c"}),
    ("/p?x=100%", {"x": "100%"}),
    ("/p?x=%zz%41", {"x": "%zzA"}),
    ("/p?x=%-1", {"x": "%-1"}),
    ("/p?x=%C3%A9", {"x": "é"}),
    ("/p?x=%FF", {"x": "�"}),
    ("/p?k=a=b", {"k": "a=b"}),
    ("/p?a=1;b=2", {"a": "1;b=2"}),
    ("/p?u=/p?x=1", {"u": "/p?x=1"}),
    ("/p?=v", {"": "v"}),
    ("/p?", {}),
    ("/p", {}),
    (None, {}),
    ("/résumé?q=naïve&r=caf%C3%A9", {"q": "naïve", "r": "café"}),
]


def first_values(url):
    if url is None or "?" not in url:
        return {}
    parsed = parse_qs(url.split("?", 1)[1], separator="&")
    return {k: v[0] for k, v in parsed.items()}


def test_query_params_edge_cases(spark):
    df = spark.createDataFrame([(u,) for u, _ in QUERY_CASES], "u string")
    got = [r.m for r in df.select(query_params("u").alias("m")).collect()]
    assert got == [dict(want) for _, want in QUERY_CASES]


def test_query_params_match_python_first_values(spark):
    urls = [u for u, _ in QUERY_CASES if u is not None] + [
        "/s?q=cell+type&ontologyId=efo&ontologyId=go", "/s?x=%2F%2f&y=%E2%82%AC", "/s?&&a=1&&"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [r.m for r in df.select(query_params("u").alias("m")).collect()]
    assert got == [first_values(u) for u in urls]


def test_long_values_are_kept_whole(spark):
    value = "x" * 5000
    df = spark.createDataFrame([(f"/p?q={value}&r=1",)], "u string")
    assert df.select(query_params("u").alias("m")).first().m == {"q": value, "r": "1"}


def test_endpoint_base(spark):
    rows = [("/a/b?x=1",), ("/a/b",), ("",), (None,), ("/a#frag?x",), ("?x=1",)]
    df = spark.createDataFrame(rows, "u string")
    assert [r.e for r in df.select(endpoint_base("u").alias("e")).collect()] == [
        "/a/b", "/a/b", "", "", "/a#frag", ""]


TS_CASES = [
    ("2025-04-01T18:16:00.588Z", dt.datetime(2025, 4, 1, 18, 16, 0, 588000)),
    ("2025-03-07 12:02:04.810+00:00", dt.datetime(2025, 3, 7, 12, 2, 4, 810000)),
    ("2025-01-01T23:30:00-02:00", dt.datetime(2025, 1, 2, 1, 30)),
    ("2025-01-01T10:00:00.123456+05:30", dt.datetime(2025, 1, 1, 4, 30, 0, 123456)),
    ("2025-01-01T10:00:00.1Z", dt.datetime(2025, 1, 1, 10, 0, 0, 100000)),
    ("2025", None), ("2024-13-05T10:00:00Z", None), ("2025-02-30T10:00:00Z", None),
    ("2025-01-01T24:00:00Z", None), ("2025-01-01T23:59:60Z", None), ("", None), ("null", None),
    (None, None), (" 2025-01-01T10:00:00Z", None), ("2025-01-01T10:00:00Z ", None),
    ("2025-01-01T10:00:00.1234567Z", None), ("2025-01-01T10:00:00+0100", None),
    ("1735689600", None), ("2025-01-01T10:00:00", None),
]


def test_unusual_instants_are_parsed_without_a_format_pattern(spark):
    texts = {"2025-01-01 00:00:00.5-00:00": "2025-01-01 00:00:00.5", "0001-01-01T00:00:00Z": "0001-01-01 00:00:00", "2025-01-01T00:00:00+18:00": "2024-12-31 06:00:00",
             "2025-01-01T00:00:00+18:01": None, "2025-01-01T00:00:00+14:60": None, "2025-02-29T00:00:00Z": None, "2025-01-01T24:00:00Z": None, "2025-01-01T00:00:00": None}
    parsed = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_timestamp("t").cast("string").alias("p"))
    assert {r.t: r.p for r in parsed.collect()} == texts
    assert "gettimestamp" not in parsed._jdf.queryExecution().optimizedPlan().toString().lower()  # a pattern takes several times as long


def test_parse_timestamp(spark):
    df = spark.createDataFrame([(t,) for t, _ in TS_CASES], "t string")
    got = [r.p for r in df.select(parse_timestamp("t").alias("p")).collect()]
    assert got == [want for _, want in TS_CASES]


def test_date_parts_follow_utc(spark):
    df = spark.createDataFrame([("2025-01-01T23:30:00-02:00",)], "t string")
    r = df.select(*date_parts(parse_timestamp("t"))).first()
    assert (r.request_date, r.year, r.month, r.folder) == (dt.date(2025, 1, 2), 2025, 1, "2025/01/02")


def test_to_millis_truncates(spark):
    df = spark.createDataFrame([("2025-01-01T10:00:00.123999Z",)], "t string")
    assert df.select(to_millis(parse_timestamp("t")).alias("m")).first().m == dt.datetime(
        2025, 1, 1, 10, 0, 0, 123000)


def test_params_json_sorted_and_round_trips(spark):
    df = spark.createDataFrame([({"b": "2", "a": "é\"x"},), ({},)], "m map<string,string>")
    got = [r.j for r in df.select(params_json("m").alias("j")).collect()]
    assert got[0].index('"a"') < got[0].index('"b"')
    assert got[1] == "{}"
    back = df.select(F.from_json(params_json("m"), "map<string,string>").alias("m")).collect()
    assert [r.m for r in back] == [{"b": "2", "a": "é\"x"}, {}]


def test_json_param(spark):
    # made-up parameter texts, including escapes, dotted names and non-strings
    rows = [('{"trait": "diabetes"}',), ('{"trait": "type 2 diabetes"}',), ('{"trait": 5}',),
            ('{"caf\\u00e9": "1", "trait": "caf\\u00e9"}',), ('{"a.b": "x"}',), ("not json",),
            ("[1, 2]",), ("{}",)]
    df = spark.createDataFrame(rows, "p string")
    got = [r.v for r in df.select(json_param("p", "trait").alias("v")).collect()]
    assert got == ["diabetes", "type 2 diabetes", "", "café", "", "", "", ""]
    dotted = df.select(json_param("p", "a.b").alias("v")).collect()[4].v
    assert dotted == "x"


def test_canonical_params_ignores_order_and_escaping(spark):
    rows = [('{"q": "caf\\u00e9", "ontologyId": "go"}',), ('{"ontologyId":"go","q":"café"}',),
            ('{"q": "cafe", "ontologyId": "go"}',), ("not json",)]
    df = spark.createDataFrame(rows, "p string")
    got = [r.c for r in df.select(canonical_params("p").alias("c")).collect()]
    assert got[0] == got[1] and got[0] != got[2] and got[3] != got[0]


def test_event_id_law(spark):
    ts = dt.datetime(2025, 1, 1, 10, 0, 0, 123000)
    rows = [
        ("OLS", "/ols4/api/search?q=x", '{"q": "x"}', ts, "France"),
        ("OLS", "/ols4/api/search", '{"q":"x"}', ts, "Unknown"),
        ("OLS", "/ols4/api/search", '{"q": "y"}', ts, "France"),
        ("GWAS", "/ols4/api/search", '{"q": "x"}', ts, "France"),
        ("OLS", "/ols4/api/search", '{"q": "x"}', ts + dt.timedelta(milliseconds=1), "France"),
    ]
    df = spark.createDataFrame(rows, "resource string, endpoint string, parameters string, "
                                     "request_timestamp timestamp, country string")
    ids = [r.e for r in df.select(event_id().alias("e")).collect()]
    assert ids[0] == ids[1]
    assert len(set(ids[1:])) == 4


def test_path_words_and_ontology(spark):
    rows = [("OLS", "/ols4/ontologies/go/classes"), ("OLS", "/ols4/ontologies/gorilla"),
            ("OLS", "/ols4/ontologies/EFO?x=1"), ("GWAS", "/ols4/ontologies/efo/x"),
            ("OLS", "/a%2Fb")]
    df = spark.createDataFrame(rows, "r string, p string")
    got = df.select(path_words("p").alias("w"), ontology_id("r", "p").alias("o")).collect()
    assert got[0].w == ["ols4", "ontologies", "go", "classes"] and got[0].o == "go"
    assert "go" not in got[1].w
    assert got[2].o == "EFO" and got[3].o == ""
    assert got[4].w == ["a", "2fb"]


@pytest.mark.parametrize("name,matches", [
    ("/pub/databases/GWAS/x", True), ("/pub/databases/gwas_catalog/x", True),
    ("/pub/databases/gwasx/x", True), ("/mirror/pub/databases/gwas/x", True),
    ("/pub/database/gwas/x", False), ("/pub/databasesgwas/x", False), (None, False),
])
def test_ftp_phrase(spark, name, matches):
    df = spark.createDataFrame([(name,)], "f string")
    pattern = phrase_text(F.lit("/pub/databases/gwas"))
    got = df.select(F.coalesce(phrase_text("f").contains(pattern), F.lit(False)).alias("m")).first().m
    assert got is matches


def test_query_params_random_strings_match_parse_qs(spark):
    import random

    rng = random.Random(20250701)
    alphabet = ["a", "b", "A", "=", "&", "%", "+", " ", ";", "?", "é", "%41", "%2", "%C3%A9", "%FF", "%zz", "x"]
    urls = ["/p?" + "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 24))) for _ in range(300)]
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "i int, u string")
    got = {r.i: r.m for r in df.select("i", query_params("u").alias("m")).collect()}
    for i, u in enumerate(urls):
        assert got[i] == first_values(u), u
