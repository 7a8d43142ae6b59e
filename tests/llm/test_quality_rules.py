import random
import re
from collections import Counter

from hitlens.llm.quality_rules import judge


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_plain_python(spark):
    rng = random.Random(7)
    texts = [None, "", " \t\r\n", "one", "a b c d e", "a b c d e f a b c d e", "é x  y\x0bz <|>", "x " * 3000, "\n\n a\n a\n\nb\n a"]
    texts += ["".join(rng.choice(["a", "b", " ", " ", "\n", "c#"]) for _ in range(rng.randint(1, 120))) for _ in range(300)]
    found = judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(found) == len(texts)
    for r in found:
        expected = counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, repr(texts[r.doc_id])
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert r.kept == (not r.failed_rules) and not (r.kept and r.base_failed)


def test_verdicts_and_clashing_columns(spark):
    clean = "The keeper of the old mill went down to the river and looked for a boat that was still dry."
    rows = [(1, clean), (1, clean), (2, "%%% ### &&& *** " * 20), (3, clean + "\n" + clean), (4, "qwrt zxcv bnmp lkjh gfds " + " ".join(f"x{i}y" for i in range(20)))]
    found = judge(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as n_words", "1 as kept")).collect()
    assert sorted((r.doc_id, r.kept) for r in found) == [(1, True), (1, True), (2, False), (3, False), (4, False)]
    assert "stop_words" in next(r.failed_rules for r in found if r.doc_id == 4)
