"""Personal identifiers in texts: by pattern, and by the contexts that surround them.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern.
These sure finds are the seeds of a bootstrap: the two words before a seed form a
lexical pattern.  Spark scores the graph of patterns and instances in rounds.  A
pattern is as good as the share of its instances that are identifiers of one kind,
an instance as good as its patterns; patterns of high confidence then name further
runs of identifier-like words that follow them.  All of it is built-in column expressions.

Positions count code points, from 0, with the end excluded.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.operators.sizing import broadcast_if_small
from hitlens.session import checkpoint


SPAN = "array<struct<start: int, end: int, value: string>>"


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def any_match(match: Column) -> Column:
    return F.lit(True)


def byte_parts(match: Column) -> Column:
    """Whether all parts between dots are at most 255."""
    return F.forall(F.split(match, r"\."), lambda part: (F.length(F.regexp_replace(part, "^0+", "")) <= 3) & (F.right(part, F.lit(3)).cast("int") <= 255))


def luhn(match: Column) -> Column:
    """Whether the check digit is right: from the right, every second digit counts double, less 9 beyond 9."""
    pairs = F.regexp_extract_all(F.concat(F.lit("0"), F.reverse(digits(match)), F.lit("0")), F.lit("([0-9])([0-9])"), F.lit(0))
    doubled = lambda digit: F.translate(digit, "0123456789", "0246813579").cast("int")
    single = lambda digit: digit.cast("int")
    total = F.aggregate(pairs, F.lit(0), lambda total, pair: total + doubled(F.left(pair, F.lit(1))) + single(F.right(pair, F.lit(1))))
    return total % 10 == 0


def eight_to_fifteen(match: Column) -> Column:
    return F.length(digits(match)).between(8, 15)


class Kind(NamedTuple):
    """One kind of identifier: a pattern, and the condition on a match that makes it one."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]


#: A match can only start where a run of its characters starts or the last match ended, so each run is read once.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", any_match),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", byte_parts),
    Kind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])", luhn),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", eight_to_fifteen),
)

#: What could be an identifier: neighbouring words with a digit or an @ each, up to a punctuation mark, of 6 to 64 characters together.
OTHER = Kind("other", r"(?<!\S)(?=[^\s0-9@]{0,64}[0-9@])(?:\S|(?<![.,;:!?])[\x20\t](?=[^\s0-9@]{0,64}[0-9@])){6,64}(?!\S)", any_match)
CONTEXT = r"(\S{1,40}\s+\S{1,40})\s+$"
CONTEXT_REACH = 90
ROUNDS = 2
LEAST_CONFIDENCE = 0.8
LEAST_SUPPORT = 3
BROADCAST_ROWS = 50_000  # contexts of at most 81 characters


def pieces(before: Column, text: Column, pattern: str) -> Column:
    """The matches of a pattern, each with the text ``before`` it; the last piece has no match."""
    matches = F.when(F.size(before) > 1, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>"))
    return F.zip_with(before, matches, lambda b, m: F.struct(b.alias("before"), m.alias("match")))


def is_valid(piece: Column, valid: Callable[[Column], Column]) -> Column:
    return piece["match"].isNotNull() & F.coalesce(valid(piece["match"]), F.lit(False))


def spans(found: Column, valid: Callable[[Column], Column]) -> Column:
    """Positions and values of the valid matches among ``pieces``."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(seen: Column, piece: Column) -> Column:
        begin = seen.at + F.char_length(piece["before"])
        end = begin + F.coalesce(F.char_length(piece["match"]), F.lit(0))
        span = F.array(F.struct(begin.alias("start"), end.alias("end"), piece["match"].alias("value")))
        return F.struct(end.alias("at"), F.when(is_valid(piece, valid), F.concat(seen.spans, span)).otherwise(seen.spans).alias("spans"))

    return F.when(F.size(found) > 1, F.aggregate(found, start, step, lambda seen: seen.spans)).otherwise(F.array().cast(SPAN))


def cut(rows: DataFrame, text: str, kinds: tuple[Kind, ...]) -> DataFrame:
    """Adds the ``pieces`` of each kind as a column named after it; each pattern cuts the text once."""
    out = rows.withColumns({kind.name: F.split(text, kind.pattern, -1) for kind in kinds})
    return out.withColumns({kind.name: pieces(F.col(kind.name), F.col(text), kind.pattern) for kind in kinds})


def find_by_pattern(texts: DataFrame, text: str = "text") -> DataFrame:
    """Adds an array of spans for each kind, and one for the words that only could be identifiers, for every whole text.

    Sure finds are blotted out before the other words are looked for, so that these end where a sure find begins.
    """
    found = cut(texts, text, KINDS).withColumns({kind.name: spans(F.col(kind.name), kind.valid) for kind in KINDS})
    sure = sum((F.size(kind.name) for kind in KINDS), F.lit(0)) > 0
    found = replaced(found.withColumn("_rest", F.when(sure, F.col(text))), "_rest", lambda kind, match: F.repeat(F.lit("x"), F.char_length(match)))
    found = cut(found.withColumn("_rest", F.coalesce("_rest", text)), "_rest", (OTHER,))
    return found.withColumn(OTHER.name, spans(F.col(OTHER.name), OTHER.valid)).drop("_rest")


def context(text: Column, start: Column) -> Column:
    """The two words before a position, in lower case and without digits; empty if there are none."""
    near = F.substring(text, F.greatest(start - CONTEXT_REACH, F.lit(0)) + 1, F.least(start, F.lit(CONTEXT_REACH)))
    return F.regexp_replace(F.lower(F.regexp_extract(near, CONTEXT, 1)), r"[0-9\s]+", " ")


def mentions(texts: DataFrame, text: str = "text") -> DataFrame:
    """Replaces the text by ``seeds`` and ``others``: arrays of (kind, start, end, value, context).

    Words that overlap a seed are not among the others.
    """
    found = find_by_pattern(texts, text)

    def described(kind: str) -> Column:
        return F.transform(kind, lambda span: F.struct(
            F.lit(kind).alias("kind"), span.start.alias("start"), span.end.alias("end"), span.value.alias("value"), context(F.col(text), span.start).alias("context")))

    found = found.withColumns({"seeds": F.concat(*(described(kind.name) for kind in KINDS)), "others": described(OTHER.name)})
    free = lambda word: ~F.exists("seeds", lambda seed: (seed.start < word.end) & (word.start < seed.end))
    return found.withColumn("others", F.filter("others", free)).drop(text, OTHER.name, *(kind.name for kind in KINDS))


def learn_contexts(found: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Contexts that foretell one kind of identifier: (context, kind, confidence), from rows of ``mentions``.

    A context's confidence is the mean score of its distinct values; seeds score 1, other
    words the confidence of their best context so far.  It takes ``LEAST_SUPPORT`` of score
    and ``LEAST_CONFIDENCE``; equal kinds are told apart by name.
    """
    edges = checkpoint(
        found.select(F.explode(F.concat("seeds", "others")).alias("m")).where("m.context <> ''")
        .groupBy("m.context", "m.value").agg(F.max(F.when(F.col("m.kind") != OTHER.name, F.col("m.kind"))).alias("seed")))
    scored = edges.select("context", "value", F.col("seed").alias("kind"), F.when(F.col("seed").isNull(), 0.0).otherwise(1.0).alias("score"))
    for left in reversed(range(rounds)):
        totals = scored.groupBy("context", "kind").agg(F.sum("score").alias("score"), F.count("*").alias("values"))
        contexts = totals.groupBy("context").agg(
            F.max(F.when(F.col("kind").isNotNull(), F.struct("score", "kind"))).alias("best"), F.sum("values").alias("values")
        ).select("context", "best.kind", F.col("best.score").alias("support"), (F.col("best.score") / F.col("values")).alias("confidence")).where(
            (F.col("support") >= LEAST_SUPPORT) & (F.col("confidence") >= (LEAST_CONFIDENCE if not left else LEAST_CONFIDENCE / 2)))
        contexts = checkpoint(contexts.select("context", "kind", "confidence"))
        if left:
            told = edges.where("seed is null").join(contexts, "context").groupBy("value").agg(F.max(F.struct("confidence", "kind")).alias("told"))
            scored = edges.join(told, "value", "left").select(
                "context", "value", F.coalesce("seed", "told.kind").alias("kind"),
                F.when(F.col("seed").isNotNull(), 1.0).otherwise(F.coalesce("told.confidence", F.lit(0.0))).alias("score"))
    return contexts


def learned(found: DataFrame, contexts: DataFrame, key: str) -> DataFrame:
    """The other words whose context foretells an identifier, for each ``key``: an array of (kind, start, end, value, confidence).

    Keys without such words are missing; rows with equal keys must have equal texts.
    """
    known = broadcast_if_small(contexts.select("context", F.col("kind").alias("told"), "confidence"), BROADCAST_ROWS)
    words = found.select(key, F.explode("others").alias("m")).join(known, F.col("m.context") == F.col("context"))
    return words.groupBy(key).agg(F.collect_set(F.struct(F.col("told").alias("kind"), "m.start", "m.end", "m.value", "confidence")).alias("learned"))


def kind_of_values(found: Column) -> Column:
    """A map from the values of ``learned`` to their kinds; of several kinds, the one of highest confidence, then by name."""
    ordered = F.sort_array(F.transform(found, lambda s: F.struct(s.value.alias("value"), (-s.confidence).alias("doubt"), s.kind.alias("kind"))))
    values = F.transform(ordered, lambda s: s.value)
    best = F.filter(ordered, lambda s, at: ~F.get(values, at - 1).eqNullSafe(s.value))
    return F.map_from_entries(F.transform(best, lambda s: F.struct(s.value, s.kind)))


def listed(found: Column) -> Column:
    """``kind:start:end`` of spans, by kind in the order of KINDS, then by start, joined by commas."""
    ranked = F.array(*(F.lit(kind.name) for kind in KINDS))
    ordered = F.sort_array(F.transform(found, lambda s: F.struct(F.array_position(ranked, s.kind).alias("rank"), s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def masked(found: Column, mask: Callable[[Column], Column]) -> Column:
    """The text of ``pieces``, with matches replaced by their mask where that isn't null."""
    return F.array_join(F.transform(found, lambda p: F.concat(p["before"], F.coalesce(mask(p), p["match"], F.lit("")))), "")


def replaced(rows: DataFrame, text: str, mask: Callable[[Kind, Column], Column]) -> DataFrame:
    """Replaces the sure finds in a column by their mask, one kind after the other."""
    for kind in KINDS:
        rows = rows.withColumn("_pieces", F.split(text, kind.pattern, -1))
        rows = rows.withColumn(text, F.when(F.size("_pieces") <= 1, F.col(text)).otherwise(masked(
            pieces(F.col("_pieces"), F.col(text), kind.pattern), lambda p: F.when(is_valid(p, kind.valid), mask(kind, p["match"])))))
    return rows.drop("_pieces")


def redact(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replaces every identifier in ``text``, by pattern or learned context, by its kind in brackets, as in [EMAIL].

    Null texts stay null; all other columns and all rows stay.
    """
    content = F.col(text).cast("string")
    found = checkpoint(mentions(documents.where(content.isNotNull()).select(F.md5(content).alias("digest"), content.alias("text"))))
    words = learned(found, learn_contexts(found), "digest").select("digest", kind_of_values(F.col("learned")).alias("_learned"))
    packed = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"), content.alias("_text"))  # so no column name can clash
    out = packed.join(broadcast_if_small(words, BROADCAST_ROWS), F.md5("_text") == F.col("digest"), "left")
    told = lambda p: F.concat(F.lit("["), F.upper(F.element_at("_learned", p["match"])), F.lit("]"))
    out = replaced(out, "_text", lambda kind, match: F.lit(f"[{kind.name.upper()}]"))
    out = out.withColumn("_pieces", F.when(F.col("_learned").isNotNull(), F.split("_text", OTHER.pattern, -1)))
    out = out.withColumn("_text", F.when(F.col("_learned").isNull(), F.col("_text")).otherwise(
        masked(pieces(F.col("_pieces"), F.col("_text"), OTHER.pattern), told)))
    return out.select(*(F.col("_text").alias(c) if c == text else F.col(f"row.`{c}`") for c in documents.columns))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """The identifiers in every document: counts by kind and positions of the sure ones, and all positions."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = checkpoint(mentions(documents).withColumn("row", F.monotonically_increasing_id()))
    result = found.join(learned(found, learn_contexts(found), "row"), "row", "left")
    count = lambda kind: F.size(F.filter("seeds", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
    plain = lambda spans: F.transform(spans, lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end")))
    found_all = F.when(F.col("learned").isNull(), plain("seeds")).otherwise(F.concat(plain("seeds"), plain("learned")))
    return result.select("doc_id", *(count(kind.name) for kind in KINDS), F.sha2(listed(F.col("seeds")), 256).alias("base_sha256"), listed(found_all).alias("spans"))
