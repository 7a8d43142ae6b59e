"""Routing: assign hits to resources by host, path-prefix and FTP file rules.

A rule is ``(resource, host, pattern)``.  Its kind follows from the pattern:
``/*`` selects a whole host, a pattern under ``/pub/databases/`` selects FTP
downloads by file name (host ignored), anything else is a literal,
case-sensitive path prefix on the rule's host.  Hosts compare case-insensitively.

Plans: web rules are joined on the lower-cased host, so the join is an
equi-join (broadcast hash join when the rule set is small, shuffled
otherwise).  FTP rules are matched by phrase containment; with a small rule
set that is a broadcast nested-loop join over a handful of rules.  All routing
happens in one scan per source: no per-rule query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.functions.paths import phrase_text
from hitlens.operators.sizing import MAX_BROADCAST_RULES, fits

# Pattern kinds, from the pattern text.
FTP_PATTERN_PREFIX = "/pub/databases/"
WHOLE_HOST_PATTERN = "/*"

ROUTED_COLUMNS = ["source", "hit_id", "resource", "ts_text", "host", "url_path", "file_name",
                  "country_name", "fetched_at"]


def rules_table(rules: DataFrame) -> DataFrame:
    """One row per routing rule with its kind and match prefix.

    ``kind`` is ``ftp`` for patterns under ``/pub/databases/``, ``host`` for
    exactly ``/*``, else ``prefix``.  ``prefix`` is the pattern (prefix rules),
    the pattern without a trailing ``*`` (ftp rules) or null (host rules).
    """
    pattern = F.col("pattern")
    kind = (F.when(pattern.startswith(FTP_PATTERN_PREFIX), "ftp")
            .when(pattern == WHOLE_HOST_PATTERN, "host")
            .otherwise("prefix"))
    prefix = (F.when(kind == "prefix", pattern)
              .when(kind == "ftp", F.regexp_replace(pattern, r"\*$", ""))
              .otherwise(F.lit(None).cast("string")))
    return rules.select(
        F.col("resource_name").alias("resource"),
        F.col("destination_host").alias("host"),
        pattern.alias("pattern"),
        kind.alias("kind"),
        prefix.alias("prefix"),
    )


def flatten_config(config: DataFrame) -> DataFrame:
    """The flat rules of a nested routing configuration, one row per endpoint pattern.

    ``config`` has ``resources``: an array of (name, destination-host, endpoints),
    endpoints being an array of patterns.  Resources without patterns give no rule.
    """
    resources = config.select(F.inline("resources"))
    return resources.select(F.col("name").alias("resource_name"), F.col("`destination-host`").alias("destination_host"), F.explode("endpoints").alias("pattern"))


def _web_rows(web: DataFrame) -> DataFrame:
    cols = set(web.columns)
    country = F.col("country_name") if "country_name" in cols else F.col("geo.country_name")
    return web.select(
        F.lit("web").alias("source"), "hit_id", "ts_text", "host", "url_path",
        F.lit(None).cast("string").alias("file_name"),
        country.alias("country_name"), "fetched_at",
    )


def _ftp_rows(ftp: DataFrame) -> DataFrame:
    cols = set(ftp.columns)
    country = F.col("country_name") if "country_name" in cols else F.col("geo.country_name")
    return ftp.select(
        F.lit("ftp").alias("source"), "hit_id", "ts_text", "host", "url_path", "file_name",
        country.alias("country_name"), "fetched_at",
    )


def _maybe_broadcast(rules: DataFrame, limit: int) -> tuple[DataFrame, bool]:
    small = fits(rules, limit)
    return (F.broadcast(rules) if small else rules), small


# ---------------------------------------------------------------- per rule


def _web_by_rule(web_rows: DataFrame, rules: DataFrame, kinds: tuple[str, ...],
                 limit: int) -> DataFrame:
    r = rules_table(rules).filter(F.col("kind").isin(*kinds)).select(
        F.col("resource"), F.col("pattern"), F.col("kind"), F.col("prefix"),
        F.lower(F.col("host")).alias("_rule_host"))
    r, _ = _maybe_broadcast(r, limit)
    cond = (F.lower(web_rows["host"]) == r["_rule_host"]) & (
        (r["kind"] == "host") | web_rows["url_path"].startswith(r["prefix"]))
    return web_rows.join(r, cond, "inner").drop("_rule_host", "kind", "prefix")


def _ftp_by_rule(ftp_rows: DataFrame, rules: DataFrame, limit: int) -> DataFrame:
    r = (rules_table(rules).filter(F.col("kind") == "ftp")
         .select("resource", "pattern", phrase_text(F.col("prefix")).alias("_phrase"))
         .filter(F.col("_phrase") != " "))
    hits = ftp_rows.withColumn("_file_phrase", phrase_text(F.col("file_name")))
    if fits(r, limit):
        cond = F.col("_file_phrase").contains(F.col("_phrase"))
        out = hits.join(F.broadcast(r), cond, "inner")
    else:
        out = _ftp_shuffled_match(hits, r).drop("_row")
    return out.drop("_file_phrase", "_phrase")


def _ftp_shuffled_match(hits: DataFrame, phrases: DataFrame) -> DataFrame:
    """FTP phrase matching without a broadcast, for rule sets past the bound.

    Each file phrase is cut into its word suffixes, and each suffix to every
    length that a rule phrase has.  A rule matches when one of these texts
    equals its phrase, so the join is on whole phrases and only true matches
    share a key.  Returns one row per (input row ``_row``, rule); several
    matching places in one hit count once.
    """
    lengths = [r.length for r in phrases.select(F.length("_phrase").alias("length")).distinct().sort("length").collect()]  # at most a path's length
    at_word = F.filter(F.sequence(F.lit(1), F.length("_file_phrase")), lambda i: F.substring(F.col("_file_phrase"), i, F.lit(1)) == " ")
    cuts = F.flatten(F.transform(at_word, lambda i: F.transform(
        F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: F.substring(F.col("_file_phrase"), i, n))))
    exploded = (hits.withColumn("_row", F.monotonically_increasing_id())
                .withColumn("_phrase", F.explode(F.array_distinct(cuts))))
    return exploded.join(phrases, "_phrase")


def unrouted_hits(web: DataFrame, ftp: DataFrame, rules: DataFrame, limit: int = MAX_BROADCAST_RULES) -> DataFrame:
    """The web and FTP hits that no rule matches, with the columns of routed hits but the resource."""
    w = _web_rows(web)
    web_rules = rules_table(rules).filter(F.col("kind") != "ftp").groupBy(F.lower("host").alias("_rule_host")).agg(
        F.collect_list(F.struct("kind", "prefix")).alias("_rules"))
    web_rules, _ = _maybe_broadcast(web_rules, limit)
    match = F.exists(web_rules["_rules"], lambda r: (r["kind"] == "host") | w["url_path"].startswith(r["prefix"]))
    web_left = w.join(web_rules, (F.lower(w["host"]) == web_rules["_rule_host"]) & match, "left_anti")

    phrases = (rules_table(rules).filter(F.col("kind") == "ftp")
               .select(phrase_text(F.col("prefix")).alias("_phrase")).filter(F.col("_phrase") != " ").distinct())
    f = _ftp_rows(ftp).withColumn("_file_phrase", phrase_text(F.col("file_name")))
    if fits(phrases, limit):
        ftp_left = f.join(F.broadcast(phrases), F.col("_file_phrase").contains(F.col("_phrase")), "left_anti")
    else:
        matched = _ftp_shuffled_match(f.select("_file_phrase").distinct(), phrases).select("_file_phrase").distinct()
        ftp_left = f.join(matched, "_file_phrase", "left_anti")
    return web_left.unionByName(ftp_left.drop("_file_phrase"))


def unrouted_traffic(web: DataFrame, ftp: DataFrame, rules: DataFrame, limit: int = MAX_BROADCAST_RULES) -> DataFrame:
    """Distinct hits that no rule matches, per source, host and path section.

    Hosts are in lower case and null for FTP, where rules ignore them.  A
    section is the path up to its second slash (FTP: its fourth), case kept,
    or the whole path; web paths end at their query.  Nulls form groups too.
    """
    left = unrouted_hits(web, ftp, rules, limit)
    is_web = F.col("source") == "web"
    path = F.when(is_web, F.substring_index("url_path", "?", 1)).otherwise(F.col("file_name"))
    section = lambda slashes: F.coalesce(F.nullif(F.regexp_extract(path, "^(?:[^/]*/){%d}" % slashes, 0), F.lit("")), path)
    return (left.groupBy("source", F.when(is_web, F.lower("host")).alias("host"), F.when(is_web, section(2)).otherwise(section(4)).alias("section"))
            .agg(F.count_distinct("hit_id").alias("hits")))


def route_host(web: DataFrame, rules: DataFrame, limit: int = MAX_BROADCAST_RULES) -> DataFrame:
    """Web hits of whole-site rules: host equal ignoring case, any path.

    One row per (hit row, rule): hit_id, resource, host, url_path, fetched_at.
    """
    out = _web_by_rule(_web_rows(web), rules, ("host",), limit)
    return out.select("hit_id", "resource", "host", "url_path", "fetched_at")


def route_host_prefix(web: DataFrame, rules: DataFrame, limit: int = MAX_BROADCAST_RULES) -> DataFrame:
    """Web hits of path rules: host equal ignoring case, url_path starts with the prefix."""
    out = _web_by_rule(_web_rows(web), rules, ("prefix",), limit)
    return out.select("hit_id", "resource", "host", "url_path", "fetched_at")


def route_ftp_phrase_prefix(ftp: DataFrame, rules: DataFrame,
                            limit: int = MAX_BROADCAST_RULES) -> DataFrame:
    """FTP downloads whose file name holds the rule's words in order, the last as a prefix."""
    out = _ftp_by_rule(_ftp_rows(ftp), rules, limit)
    return out.select("hit_id", "resource", "file_name", "url_path", "fetched_at")


def route_ftp_by_rule(ftp: DataFrame, rules: DataFrame, limit: int = MAX_BROADCAST_RULES) -> DataFrame:
    """FTP hits per matching rule with every hit column (source, ts_text, country, ...)."""
    return _ftp_by_rule(_ftp_rows(ftp), rules, limit)


def route_by_rule(web: DataFrame, ftp: DataFrame, rules: DataFrame,
                  limit: int = MAX_BROADCAST_RULES) -> DataFrame:
    """One row per (hit row, matching rule), with the rule's pattern."""
    return rows_by_rule(route_hits_with_patterns(web, ftp, rules, limit))


def rows_by_rule(routed_with_patterns: DataFrame) -> DataFrame:
    """Per-resource routed rows expanded to one row per matching rule."""
    return routed_with_patterns.select(*ROUTED_COLUMNS, F.explode("patterns").alias("pattern"))


# ------------------------------------------------------------ per resource


def route_hits_with_patterns(web: DataFrame, ftp: DataFrame, rules: DataFrame,
                             limit: int = MAX_BROADCAST_RULES) -> DataFrame:
    """``route_hits`` plus ``patterns``: the resource's rules that matched the hit.

    One routing pass serves both grains: per resource (these rows) and per
    rule (``rows_by_rule``), so counting per rule needs no second scan.
    """
    rt = rules_table(rules)
    web_rules = (rt.filter(F.col("kind").isin("host", "prefix"))
                 .groupBy("resource", F.lower("host").alias("_rule_host"))
                 .agg(F.collect_list(F.struct("kind", "prefix", "pattern")).alias("_rules")))
    web_rules, _ = _maybe_broadcast(web_rules, limit)
    w = _web_rows(web)

    def web_match(r):
        return (r["kind"] == "host") | w["url_path"].startswith(r["prefix"])

    matched = F.transform(F.filter(web_rules["_rules"], web_match), lambda r: r["pattern"])
    web_routed = (w.join(web_rules, (F.lower(w["host"]) == web_rules["_rule_host"])
                         & F.exists(web_rules["_rules"], web_match))
                  .select(*ROUTED_COLUMNS, matched.alias("patterns")))

    ftp_rules = (rt.filter(F.col("kind") == "ftp")
                 .select("resource", "pattern", phrase_text(F.col("prefix")).alias("_phrase"))
                 .filter(F.col("_phrase") != " "))
    f = _ftp_rows(ftp).withColumn("_file_phrase", phrase_text(F.col("file_name")))
    if fits(ftp_rules, limit):
        grouped = F.broadcast(ftp_rules.groupBy("resource")
                              .agg(F.collect_list(F.struct("_phrase", "pattern")).alias("_phrases")))

        def ftp_match(p):
            return f["_file_phrase"].contains(p["_phrase"])

        ftp_matched = F.transform(F.filter(grouped["_phrases"], ftp_match), lambda p: p["pattern"])
        ftp_routed = (f.join(grouped, F.exists(grouped["_phrases"], ftp_match))
                      .select(*ROUTED_COLUMNS, ftp_matched.alias("patterns")))
    else:
        ftp_routed = (_ftp_shuffled_match(f, ftp_rules)
                      .groupBy("_row", *ROUTED_COLUMNS)
                      .agg(F.collect_list("pattern").alias("patterns"))
                      .select(*ROUTED_COLUMNS, "patterns"))
    return web_routed.unionByName(ftp_routed)


def route_hits(web: DataFrame, ftp: DataFrame, rules: DataFrame,
               limit: int = MAX_BROADCAST_RULES) -> DataFrame:
    """Label each hit with every resource whose rule matches; unmatched hits drop out.

    One row per (hit row, matching resource): rules are grouped per resource
    first, so a hit matched by two rules of one resource still appears once,
    while repeated input rows stay repeated.
    """
    return route_hits_with_patterns(web, ftp, rules, limit).drop("patterns")


def union_web_ftp(web: DataFrame, ftp: DataFrame, rules: DataFrame, resource: str,
                  limit: int = MAX_BROADCAST_RULES) -> DataFrame:
    """All hits of one resource's rules, web and FTP, concatenated; duplicates stay.

    A hit matched by two rules of the resource appears once per rule.
    """
    own = rules.filter(F.col("resource_name") == F.lit(resource))
    routed = route_by_rule(web, ftp, own, limit)
    return routed.select("source", "hit_id", "resource", "pattern", "ts_text", "url_path",
                         "file_name", "fetched_at")


def route_hit_counts(routed_with_patterns: DataFrame, rules: DataFrame) -> DataFrame:
    """Hits per rule, per resource (pattern null) and overall (both null).

    Takes the rows of ``route_hits_with_patterns``: a hit matched by two
    rules of one resource counts for both rules but once for the resource.
    Rules and resources without hits report 0.  The hits are read once; their
    counts meet the small rule table after aggregation.
    """
    level = lambda resource, pattern: F.struct(resource.alias("resource"), pattern.alias("pattern"))
    none = F.lit(None).cast("string")
    counted = (routed_with_patterns
               .select(F.explode(F.concat(
                   F.transform("patterns", lambda p: level(F.col("resource"), p)),
                   F.array(level(F.col("resource"), none), level(none, none)))).alias("level"))
               .groupBy("level.resource", "level.pattern").agg(F.count(F.lit(1)).alias("hits")))
    named = rules.select(F.explode(F.array(
        level(F.col("resource_name"), F.col("pattern")), level(F.col("resource_name"), none), level(none, none))).alias("level"))
    rows = named.union(routed_with_patterns.sparkSession.range(1).select(level(none, none))).distinct().select(
        F.col("level.resource").alias("_resource"), F.col("level.pattern").alias("_pattern"))
    return (rows.join(counted, F.col("_resource").eqNullSafe(F.col("resource")) & F.col("_pattern").eqNullSafe(F.col("pattern")), "left")
            .select(F.col("_resource").alias("resource"), F.col("_pattern").alias("pattern"),
                    F.coalesce("hits", F.lit(0)).cast("long").alias("hits")))
