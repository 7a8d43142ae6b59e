"""Quality rules for texts, compiled from a table of thresholds into one Spark projection.

Every measure is a built-in column expression over the whole text: lengths, shares
of symbols and of stop words, and repetition of lines and of five-word windows.  A
rule bounds one measure from below, from above or both.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 5

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and as at be by for from in is it not of on or that the this to was with "
    "auf das den der des die ein eine im ist mit nicht sich und von zu "
    "au avec ce dans de des du en est et la le les par pas pour que qui sur un une "
    "al como con del el es las lo los no para por se su y"
).split()


class Rule(NamedTuple):
    """Texts whose measure is below ``least`` or above ``most`` fail; None leaves a side open.

    The rule doesn't judge texts of fewer than ``from_words`` words.
    """

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


RULES = (
    Rule("word_length", "word_length", 2, 20),
    Rule("symbols", "symbols_per_word", most=0.1),
    Rule("stop_words", "stop_word_share", least=0.02, from_words=20),
    Rule("repeated_lines", "repeated_line_share", most=0.5),
)

#: What every text must have: enough words, and few of them in repeated windows.
BASE_RULES = (Rule("words", "n_words", least=10), Rule("repetition", "repeated_word_share", most=0.2))


def windows(words: Column, n_words: Column) -> Column:
    """A hash of each five-word window, in order."""
    return F.when(n_words >= WINDOW, F.transform(F.sequence(F.lit(0), (n_words - WINDOW).cast("int")),
                                                 lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW)))))


def covered_words(places: Column) -> Column:
    """How many words lie in the repeated windows at these ascending positions."""
    start = F.struct(F.lit(-WINDOW).alias("at"), F.lit(0).cast("bigint").alias("words"))
    return F.aggregate(places, start, lambda seen, at: F.struct(
        at.alias("at"), (seen.words + F.least(F.lit(WINDOW), at - seen.at)).alias("words")), lambda seen: seen.words)


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """Adds the measures of each whole text, null texts as empty ones.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``; the shares follow from them.
    Columns of these names are replaced.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    names = ["_words", "_lines", "_windows", "_repeated", "n_words", "word_chars", "n_symbols", "n_stop_words", "n_dup_lines", "n_repeat_words",
             "word_length", "symbols_per_word", "stop_word_share", "repeated_line_share", "repeated_word_share"]
    out = documents.withColumns({"_words": F.array_remove(F.split(content, f"{SPACE}+"), ""), "_lines": lines,
                                 "n_symbols": F.regexp_count(content, F.lit(SYMBOL)).cast("bigint")} | {
                                     n: F.lit(None) for n in names if n not in ("_words", "_lines", "n_symbols") and n in documents.columns})
    out = out.withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("bigint"),
        "n_stop_words": F.size(F.filter("_words", lambda word: F.lower(word).isin(STOP_WORDS))).cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "_windows": windows(F.col("_words"), F.size("_words")),
    })
    # only texts that repeat a window sort them: equal ones are then neighbours
    out = out.withColumn("_repeated", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda window, at: F.struct(window.alias("window"), at.alias("at"))))))
    same = lambda x, i: F.get("_repeated", i).window == x.window
    places = F.sort_array(F.transform(F.filter("_repeated", lambda x, i: F.coalesce(same(x, i - 1), F.lit(False)) | F.coalesce(
        same(x, i + 1), F.lit(False))), lambda x: x["at"]))
    out = out.withColumn("n_repeat_words", F.when(F.col("_repeated").isNull(), F.lit(0)).otherwise(covered_words(places)).cast("bigint"))
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))
    out = out.withColumns({
        "word_length": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "stop_word_share": share("n_stop_words", "n_words"),
        "repeated_line_share": F.when(F.size("_lines") > 0, F.col("n_dup_lines") / F.size("_lines")).otherwise(F.lit(0.0)),
        "repeated_word_share": share("n_repeat_words", "n_words"),
    })
    return out.drop("_words", "_lines", "_windows", "_repeated")


def failed(rules: tuple[Rule, ...]) -> Column:
    """The names of the rules that a measured row breaks, as one expression."""
    def broken(rule: Rule) -> Column:
        value = F.col(rule.measure)
        low = value < rule.least if rule.least is not None else F.lit(False)
        outside = low | (value > rule.most if rule.most is not None else F.lit(False))
        return outside & (F.col("n_words") >= rule.from_words) if rule.from_words else outside

    return F.filter(F.array(*(F.when(broken(rule), F.lit(rule.name)) for rule in rules)), lambda name: name.isNotNull())


def judge(documents: DataFrame, rules: tuple[Rule, ...] = RULES, base: tuple[Rule, ...] = BASE_RULES, text: str = "text") -> DataFrame:
    """Adds the measures, ``base_failed``, ``failed_rules`` and ``kept`` (no rule broken); all rows stay."""
    measured = measure(documents, text)
    return measured.withColumns({"base_failed": F.size(failed(base)) > 0, "failed_rules": failed((*base, *rules))}).withColumn(
        "kept", F.size("failed_rules") == 0)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The counts and the verdict for every document."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return judge(documents).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")
