import hashlib
import random
import re

from hitlens.llm.middle_filling import document_middles, fill_in_middle, restore


def plain(key, text):
    """The expected row, by slicing lists of units."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    first, second = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:first], units[first:second], units[second:]))
    form = "spm" if h[3] % 100 < 20 else "psm"
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), out


def test_equals_slicing_and_restores(spark, tmp_path):
    rng = random.Random(5)
    parts = ["ab", "Z", " ", "\n", "é", "😀", "<", "P>", "S", ">", "<S", "<M", "7", "\x00", "x" * 50]
    texts = [None, "", "a", "😀", "<P>", "a <S> b", "word " * 60_000, "é" * 200_001]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(600)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = document_middles(spark, str(tmp_path)).collect()
    assert len(found) == len(texts) and {r.form for r in found} == {"plain", "psm", "spm"}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in found:
        *numbers, out = plain(r.doc_id, texts[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == tuple(numbers) and r.output_sha256 == sha(out)
        assert r.restored_sha256 == sha(texts[r.doc_id] or "")


def test_odd_tables(spark):
    rows = [(None, "one two three"), (4, "one two three"), (4, "one two three"), (5, None)]
    documents = spark.createDataFrame(rows, "id long, body string").selectExpr("*", "'x' as form", "1 as units", "'t' as text")
    arranged = fill_in_middle(documents, "id", "body")
    assert arranged.columns == ["id", "body", "text", "units", "form", "prefix_chars", "middle_chars"]
    found = restore(arranged, "body").collect()
    assert sorted((r.id or 0, r.restored, r.body) for r in found) == sorted((key or 0, text or "", plain(key, text)[4]) for key, text in rows)
    assert restore(fill_in_middle(documents.limit(0), "id", "body"), "body").collect() == []
