"""Operators on small hand-built tables, each with a brute-force or exact expectation."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hitlens import schemas
from hitlens.operators import filters, hits, parsing, routing, search, store, wide
from hitlens.sources.tables import Star

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)

# Made-up hosts, paths and rules for the tests.
RULES = [
    ("SITE", "site.example", "/*"),
    ("APP", "main.example", "/app/"),
    ("APP", "MAIN.example", "/app/v2/"),
    ("OTHER", "main.example", "/other/"),
    ("FILES", "ftp.example", "/pub/databases/gwas*"),
    ("MIRROR", "ftp.example", "/pub/databases/gwas*"),
]


def web_rows(spark, rows):
    return spark.createDataFrame(
        [(f"h{i}", "weblogs-x", ts, host, path, {"country_name": c} if c is not False else None, T0)
         for i, (ts, host, path, c) in enumerate(rows)], schemas.WEB_HITS)


def ftp_rows(spark, rows):
    return spark.createDataFrame(
        [(f"f{i}", "ftplogs-x", ts, None, name, path, {"country_name": c}, T0)
         for i, (ts, name, path, c) in enumerate(rows)], schemas.FTP_HITS)


@pytest.fixture
def rules(spark):
    return spark.createDataFrame(RULES, schemas.ROUTING_RULES)


def brute_force_routes(web, ftp):
    """Expected (hit_id, resource) pairs computed in plain Python from RULES."""
    out = []
    for h in web:
        matched = set()
        for res, host, pattern in RULES:
            if pattern.startswith("/pub/databases/") or h.host is None:
                continue
            if h.host.lower() != host.lower():
                continue
            if pattern == "/*" or (h.url_path is not None and h.url_path.startswith(pattern)):
                matched.add(res)
        out += [(h.hit_id, r) for r in matched]
    import re

    def words(s):
        return [w for w in re.split(r"[^\w]+|_", s.lower()) if w]

    for h in ftp:
        matched = set()
        for res, _, pattern in RULES:
            if not pattern.startswith("/pub/databases/") or h.file_name is None:
                continue
            p = words(pattern.rstrip("*"))
            f = words(h.file_name)
            for i in range(len(f) - len(p) + 1):
                if f[i:i + len(p) - 1] == p[:-1] and f[i + len(p) - 1].startswith(p[-1]):
                    matched.add(res)
        out += [(h.hit_id, r) for r in matched]
    return sorted(out)


def test_route_hits_against_brute_force(spark, rules):
    web = web_rows(spark, [
        ("2025-03-01T10:00:00Z", "site.example", None, "France"),
        ("2025-03-01T10:00:00Z", "SITE.example", "/x", "France"),
        ("2025-03-01T10:00:00Z", "main.example", "/app/v2/x", "France"),
        ("2025-03-01T10:00:00Z", "main.example", "/APP/x", "France"),
        ("2025-03-01T10:00:00Z", "main.example", "/app", "France"),
        ("2025-03-01T10:00:00Z", None, "/app/x", "France"),
        ("2025-03-01T10:00:00Z", "main.example", "/other/1", False),
        ("2025-03-01T10:00:00Z", "main.example", "/nothing", False),
    ])
    ftp = ftp_rows(spark, [
        ("2025-03-01T10:00:00Z", "/pub/databases/GWAS/a.tsv", None, "X"),
        ("2025-03-01T10:00:00Z", "/pub/databases/gwas_catalog/a", None, "X"),
        ("2025-03-01T10:00:00Z", "/mirror/pub/databases/gwasx/a", None, "X"),
        ("2025-03-01T10:00:00Z", "/pub/database/gwas/a", None, "X"),
        ("2025-03-01T10:00:00Z", None, "/pub/databases/gwas/a", "X"),
    ])
    got = sorted((r.hit_id, r.resource) for r in routing.route_hits(web, ftp, rules).collect())
    assert got == brute_force_routes(web.collect(), ftp.collect())
    # the same answer without broadcasting the rules
    no_bc = sorted((r.hit_id, r.resource) for r in routing.route_hits(web, ftp, rules, limit=0).collect())
    assert no_bc == got
    per_rule = sorted((r.hit_id, r.pattern) for r in routing.route_by_rule(web, ftp, rules).collect())
    per_rule_no_bc = sorted((r.hit_id, r.pattern) for r in routing.route_by_rule(web, ftp, rules, limit=0).collect())
    assert per_rule == per_rule_no_bc and len(per_rule) > len(got)


def test_repeated_rows_stay_and_rule_counts(spark, rules):
    row = ("2025-03-01T10:00:00Z", "main.example", "/app/v2/x", "France")
    web = web_rows(spark, [row, row]).withColumn("hit_id", F.lit("same"))
    ftp = ftp_rows(spark, [])
    routed = routing.route_hits(web, ftp, rules)
    assert routed.count() == 2  # one resource, two input rows
    by_rule = routing.route_by_rule(web, ftp, rules)
    assert by_rule.count() == 4  # both APP rules match each row
    with_patterns = routing.route_hits_with_patterns(web, ftp, rules)
    counts = {(r.resource, r.pattern): r.hits
              for r in routing.route_hit_counts(with_patterns, rules).collect()}
    assert counts[("APP", "/app/")] == 2 and counts[("APP", "/app/v2/")] == 2
    assert counts[("APP", None)] == 2 and counts[("SITE", None)] == 0
    assert counts[(None, None)] == 2


def test_rules_table_kinds(spark, rules):
    got = {(r.resource, r.pattern): (r.kind, r.prefix) for r in routing.rules_table(rules).collect()}
    assert got[("SITE", "/*")] == ("host", None)
    assert got[("APP", "/app/")] == ("prefix", "/app/")
    assert got[("FILES", "/pub/databases/gwas*")] == ("ftp", "/pub/databases/gwas")


def test_validation_and_dedup_survivor(spark, rules):
    later = T0 + dt.timedelta(days=3)
    base = [
        ("a", "web", "APP", "2025-03-01T10:00:00.5Z", "main.example", "/app/s?q=2", None, None, T0),
        ("b", "web", "APP", "2025-03-01T10:00:00.5Z", "main.example", "/app/s?q=1", None, "France", T0),
        ("c", "web", "APP", "2025-03-01T10:00:00.5Z", "main.example", "/app/s?q=0", None, "Spain", later),
        ("d", "web", "APP", "", "main.example", "/app/s", None, "Spain", T0),
        ("e", "web", "APP", "2025-02-30T00:00:00Z", "main.example", "/app/s", None, "Spain", T0),
        ("f", "web", "APP", "2025-03-01T10:00:00.5Z", "main.example", None, None, "", T0),
    ]
    routed = spark.createDataFrame(
        base, "hit_id string, source string, resource string, ts_text string, host string, "
              "url_path string, file_name string, country_name string, fetched_at timestamp")
    report = {r.hit_id: (r.status, r.reason) for r in parsing.reject_report(routed).collect()}
    assert report["d"] == ("rejected", "missing_timestamp")
    assert report["e"] == ("rejected", "bad_timestamp")
    assert report["f"] == ("ok", None)
    parsed = parsing.parse_requests(routed)
    assert parsed.count() == 4
    survivors = {r.endpoint: r for r in parsing.dedup_requests(parsed).collect()}
    # earliest export wins; ties by url_path: "/app/s?q=1" < "/app/s?q=2"
    assert survivors["/app/s"].hit_id == "b"
    assert survivors["/app/s"].parameters == {"q": "1"} and survivors["/app/s"].country == "France"
    assert survivors[""].country is None


def test_lookback_window(spark):
    web = web_rows(spark, [
        ("2025-06-29T23:59:59.999Z", "h", "/", "X"), ("2025-06-30T00:00:00Z", "h", "/", "X"),
        ("2025-06-30T23:59:59Z", "h", "/", "X"), ("2025-07-01T01:00:00+02:00", "h", "/", "X"),
        ("2025-07-01T00:00:00Z", "h", "/", "X"), ("bad", "h", "/", "X"),
    ])
    got = sorted(r.hit_id for r in hits.filter_lookback_days(web, "2025-07-01", 1).collect())
    assert got == ["h1", "h2", "h3"]


def small_star(spark):
    resources = spark.createDataFrame([(1, "OLS"), (2, "GWAS"), (3, "ols")], schemas.STAR_RESOURCES)
    countries = spark.createDataFrame([(10, "France"), (11, " France ")], schemas.STAR_COUNTRIES)
    endpoints = spark.createDataFrame(
        [(100, "/ols4/ontologies/go/classes", 1), (101, "/ols4/ontologies/gorilla", 1),
         (102, "/ols4/api/search", 1), (103, "/a_b", 2), (104, "/aXb/c", 2), (105, "/a\\b", 2)],
        schemas.STAR_ENDPOINTS)
    d = dt.date(2025, 3, 1)
    reqs = [(i, d, rid, eid, T0 + dt.timedelta(seconds=i), cid) for i, (rid, eid, cid) in enumerate(
        [(1, 100, 10), (1, 101, 10), (1, 102, None), (1, 102, 11), (2, 103, 10), (2, 104, 10),
         (2, 105, None)])]
    requests = spark.createDataFrame(reqs, schemas.STAR_REQUESTS)
    params = spark.createDataFrame(
        [(1, 2, d, "ontologyId", "go"), (2, 3, d, "ontologyId", "GO"), (3, 0, d, "ontologyId", "go"),
         (4, 4, d, "trait", "diabetes"), (5, 4, d, "page", "1"), (6, 5, d, "trait", "diabetes"),
         (7, 4, d, "trait", "asthma")],
        schemas.STAR_PARAMETERS)
    return Star(resources, endpoints, countries, requests, params)


def count_of(df):
    rows = df.collect()
    return rows[0].matching_requests if rows else 0


def test_search_semantics(spark):
    s = small_star(spark)
    # path word 'go' (request 0, also by parameter) and parameter (request 2); not gorilla (1)
    assert count_of(search.search_ontology(s, "GO")) == 2
    flags = {r.request_id: r.matched_by for r in search.union_ontology_matches(s, "go").collect()}
    assert flags == {0: "both", 2: "parameter"}
    assert count_of(search.search_resource(s, "GWAS", endpoint="/a_b")) == 3  # "_" is any one character
    assert count_of(search.search_resource(s, "GWAS", endpoint="/a\\b")) == 1
    assert count_of(search.search_resource(s, "ols")) == 0
    assert search.search_resource(s, "OLS", country="Nowhere").count() == 0
    assert count_of(search.search_resource(s, "OLS", country="ALL")) == 4
    assert count_of(search.search_resource(s, "OLS", country=" France ")) == 1
    assert count_of(search.search_all(s, parameters={"trait": "diabetes", "page": "1"})) == 1
    assert count_of(search.search_stats(s, "all", parameters='{"trait": "diabetes", "x": ""}')) == 2
    assert count_of(search.search_stats(s, "ols", ontology_id="go", endpoint="/nothing")) == 2
    assert search.search_resource(s, "OLS", start_date="2025-03-02", end_date="2025-03-01").count() == 0
    with pytest.raises(ValueError):
        search.search_stats(s, "GWAS", parameters="{not json")


def test_path_tokens(spark):
    s = small_star(spark)
    got = sorted(r.id for r in filters.filter_path_tokens(
        s.requests, s.endpoints, all_of=["ontologies"], none_of=["classes"]).collect())
    assert got == [1]
    got = sorted(r.id for r in filters.filter_path_tokens(s.requests, s.endpoints, prefix=["gor"]).collect())
    assert got == [1]


def test_collect_parameters_smaller_id_wins(spark):
    s = small_star(spark)
    maps = {r.request_id: r.parameters for r in store.collect_parameters(s.requests, s.parameters).collect()}
    assert maps[4] == {"trait": "diabetes", "page": "1"}
    assert maps[1] == {} and len(maps) == 7


def test_upserts_keep_keys_and_are_idempotent(spark):
    s = small_star(spark)
    names = spark.createDataFrame([("OLS",), ("NEW",), ("NEW",), ("new",), (None,)], "name string")
    once = store.upsert_names(s.resources, names)
    rows = {r.name: r.id for r in once.collect()}
    assert rows["OLS"] == 1 and rows["GWAS"] == 2 and len(rows) == 5
    assert len(set(rows.values())) == 5
    twice = {r.name: r.id for r in store.upsert_names(once, names).collect()}
    assert twice == rows
    blank = spark.createDataFrame([("",), (None,), ("Peru",)], "name string")
    assert sorted(r.name for r in store.upsert_names(s.countries, blank, skip_blank=True).collect()) == [
        " France ", "France", "Peru"]


def test_insert_new_requests_then_nothing(spark):
    s = small_star(spark)
    batch = s.requests.select("request_date", "request_timestamp", "resource_id", "endpoint_id", "country_id")
    extra = spark.createDataFrame([(dt.date(2025, 3, 2), T0, 1, 100, None)],
                                  "request_date date, request_timestamp timestamp, resource_id long, "
                                  "endpoint_id long, country_id long")
    new = store.insert_new_requests(batch.unionByName(extra), s.requests)
    assert new.count() == 1


def test_check_constraints_counts(spark):
    s = small_star(spark)
    bad_req = s.requests.unionByName(spark.createDataFrame(
        [(99, dt.date(2025, 3, 1), 9, 100, T0, 77)], schemas.STAR_REQUESTS))
    got = {r.rule: r.violations for r in store.check_constraints(
        Star(s.resources, s.endpoints, s.countries, bad_req, s.parameters)).collect()}
    assert got["request_resource_fk"] == 1 and got["request_country_fk"] == 1
    assert got["endpoint_resource_match"] == 1 and got["request_unique"] == 0
    assert len(got) == 13


def test_wide_merge_latest_wins_and_is_idempotent(spark):
    d = dt.date(2025, 3, 1)
    later = T0 + dt.timedelta(days=1)
    rows = [
        (d, T0, "OLS", "/ols4/api/search?q=caf%C3%A9", "France", '{"q": "caf\\u00e9"}', T0),
        (d, T0, "OLS", "/ols4/api/search", "Unknown", '{"q":"café"}', later),
        (d, T0, "OLS", "/ols4/api/search", "Spain", '{"q": "other"}', T0),
    ]
    df = spark.createDataFrame(rows, schemas.WIDE_REQUESTS)
    merged = wide.dedup_wide_latest(df)
    got = sorted((r.country, r.synced_at) for r in merged.collect())
    assert got == [("Spain", T0), ("Unknown", later)]
    again = wide.dedup_wide_latest(merged.drop("year", "month"))
    assert sorted(again.collect()) == sorted(merged.collect())


def test_no_python_udfs_and_pushed_filters(spark, sf_small):
    from hitlens.plans import jobs

    plan = jobs.search_resource(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    plan = jobs.filter_date_range(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(request_date), GreaterThanOrEqual(request_date" in plan
    routed = jobs.route_hits(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in routed and "PythonUDF" not in routed


@pytest.mark.parametrize("args", [
    dict(resource_name="GWAS", endpoint="/gwas/search", parameters={"trait": "diabetes"}),
    dict(resource_name="OLS", country="United Kingdom", start_date="2024-10-01"),
    dict(resource_name="ALL", parameters={"q": "cell type"}),
    dict(resource_name="ols"),
])
def test_canonical_search_equals_store_search(spark, sf_small, args):
    from hitlens.sources.tables import read_star

    star = read_star(spark, sf_small)
    canonical = store.denormalize_star(star)
    a = search.search_requests(canonical, **args).collect()
    name = args.pop("resource_name")
    b = (search.search_all(star, **args) if name == "ALL" else search.search_resource(star, name, **args)).collect()
    assert a == b


def test_top_k_per_group_matches_brute_force(spark):
    from hitlens.operators.topk import top_k_per_group

    # one hot group with many values and ties, and a few small groups
    rows = [("hot", f"v{i:04d}", i % 7) for i in range(3000)] + [("a", "x", 1), ("a", "y", 1), ("b", "z", 5)]
    df = spark.createDataFrame(rows, "g string, v string, n long")
    got = sorted(tuple(r) for r in top_k_per_group(
        df, ["g"], [F.col("n").desc(), F.col("v").asc()], 5, "v", buckets=16).select("g", "rank", "v", "n").collect())
    want = []
    for g in sorted({r[0] for r in rows}):
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:5]
        want += [(g, i + 1, r[1], r[2]) for i, r in enumerate(ranked)]
    assert got == sorted(want)


def test_written_requests_prune_date_partitions(spark, sf_tiny, tmp_path):
    from hitlens.sources.stores import write_requests
    from hitlens.sources.tables import read_star

    out = str(tmp_path / "requests")
    back = write_requests(store.denormalize_star(read_star(spark, sf_tiny)), out)
    one_day = back.filter(F.col("request_date") == F.lit("2025-01-15").cast("date"))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(request_date" in plan
    assert back.count() == read_star(spark, sf_tiny).requests.count()


def test_ftp_file_name_fallback_and_keep_query(spark):
    rows = [("f1", "ftp", "FILES", "2025-03-01T10:00:00Z", None, None, "/pub/databases/gwas/a.tsv?x=1", "X", T0),
            ("w1", "web", "APP", "2025-03-01T10:00:00Z", "main.example", "/app/s?q=1", None, "X", T0)]
    routed = spark.createDataFrame(
        rows, "hit_id string, source string, resource string, ts_text string, host string, "
              "url_path string, file_name string, country_name string, fetched_at timestamp")
    default = {r.hit_id: r.endpoint for r in parsing.parse_requests(routed).collect()}
    assert default == {"f1": "", "w1": "/app/s"}
    fallback = {r.hit_id: (r.endpoint, r.parameters) for r in
                parsing.parse_requests(routed, ftp_file_name_fallback=True).collect()}
    assert fallback["f1"] == ("/pub/databases/gwas/a.tsv", {"x": "1"})
    parsed = parsing.parse_requests(routed)
    kept = sorted(r.endpoint for r in wide.wide_from_files(parsed).collect())
    base = sorted(r.endpoint for r in wide.wide_from_files(parsed, keep_query=False).collect())
    assert kept == ["", "/app/s?q=1"] and base == ["", "/app/s"]


def test_hot_key_dedup_is_exact_and_combined_before_the_shuffle(spark):
    # a third of the rows share one natural key (made-up hits)
    n = 3000
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        ts = "2025-03-01T10:00:00.5Z" if hot else f"2025-03-01T10:{i // 60 % 60:02d}:{i % 60:02d}.{i % 1000:03d}Z"
        rows.append((f"h{i:05d}", "web", "APP", ts, "main.example", f"/app/s?i={i}", None,
                     None if i % 7 == 0 else f"C{i % 5}", T0 + dt.timedelta(seconds=(i * 7919) % n)))
    routed = spark.createDataFrame(
        rows, "hit_id string, source string, resource string, ts_text string, host string, "
              "url_path string, file_name string, country_name string, fetched_at timestamp")
    parsed = parsing.parse_requests(routed)
    got = {(r.request_timestamp, r.endpoint): r.hit_id for r in parsing.dedup_requests(parsed).collect()}
    want = {}
    for r in parsed.collect():
        key = (r.request_timestamp, r.endpoint)
        order = (r.fetched_at, r.url_path, r.country is not None, r.country or "", r.hit_id)
        if key not in want or order < want[key][0]:
            want[key] = (order, r.hit_id)
    assert got == {k: v[1] for k, v in want.items()}
    plan = parsing.dedup_requests(parsed)._jdf.queryExecution().executedPlan().toString()
    assert "partial_min_by" in plan


def test_dedup_requests_needs_no_hit_ids(spark):
    # made-up hits
    parsed = spark.sql("""
        select date'2025-03-01' as request_date, timestamp'2025-03-01 10:00:00' as request_timestamp, endpoint, 'APP' as resource,
               url_path, country, hit_id, timestamp'2025-03-02 01:00:00' as fetched_at
        from values ('/a', '/a?x=2', 'France', 'h1'), ('/a', '/a?x=1', 'Spain', 'h3'), ('/a', '/a?x=1', null, 'h2'), ('/b', '/b', null, 'h4')
             as t(endpoint, url_path, country, hit_id)""")
    rows = parsing.dedup_requests(parsed).drop("hit_id").orderBy("endpoint").collect()
    assert [(r.url_path, r.country, r.parameters) for r in rows] == [("/a?x=1", None, {"x": "1"}), ("/b", None, {})]
    assert parsing.dedup_requests(parsed.drop("hit_id")).orderBy("endpoint").collect() == rows
