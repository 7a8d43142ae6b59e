import os
import random

import pytest

from hitlens.llm.language_id import document_languages, fit, held_out, identify


def test_held_out_accuracy(spark, sf_small):
    found = document_languages(spark, sf_small).join(spark.read.parquet(os.path.join(sf_small, "documents.parquet")), "doc_id")
    judged = found.where("held_out and lang is not null and lang_pred <> 'und'").toPandas()
    assert len(judged) > 100 and (judged.lang == judged.lang_pred).mean() >= 0.97
    assert found.where("rejected and lang_pred <> 'und'").count() <= 0.01 * found.count()
    assert found.where("score < 0 or score > 1 or held_out is null").count() == 0


def test_odd_rows_and_rejection(spark):
    rows = [("en", f"the cat and the dog went out to the house number {i}") for i in range(40)]
    rows += [("de", f"der hund und die katze gingen zu dem alten haus nummer {i}") for i in range(40)] + [(None, "x"), ("en", None)]
    model = fit(spark.createDataFrame(rows, "lang string, text string"))
    texts = [(1, None), (2, ""), (3, "12 ?! 7"), (4, "the house and the dog"), (4, "the house and the dog"), (5, "der hund und die katze gingen zu dem haus"),
             (6, "漢字仮名交じり文"), (None, "the cat and the dog went out to the house " * 5000)]
    found = identify(spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "'x' as score"), model)
    assert sorted((r.doc_id or 0, r.lang_pred, r.rejected) for r in found.collect() if r.doc_id != 6) == [
        (0, "en", False), (1, "und", True), (2, "und", True), (3, "und", True), (4, "en", False), (4, "en", False), (5, "de", False)]
    assert found.where("doc_id = 6").first().rejected
    assert found.limit(0).collect() == []


@pytest.mark.parametrize("missing", ["en", "de", "es", "fr"])
def test_unlabelled_languages_and_random_letters_are_rejected(spark, sf_small, missing):
    documents = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).where("lang is not null and text is not null")
    model = fit(documents.where(~held_out() & (documents.lang != missing)))
    judged = identify(documents.where(held_out() | (documents.lang == missing)), model)
    share = dict(judged.selectExpr(f"lang = '{missing}' as other", "int(rejected) as far").groupBy("other").avg("far").collect())
    assert share[True] >= 0.9 and share[False] <= 0.02
    rng = random.Random(5)  # made up for the test
    letters = [("".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=300)),) for _ in range(50)]
    assert identify(spark.createDataFrame(letters, "text string"), model).where("not rejected").count() == 0


def test_every_label_is_learnt_and_copies_push_none_out(spark):
    rng = random.Random(9)  # made up for the test
    words = {f"l{k}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(12)] for k in range(230)}
    rows = [(lang, " ".join(rng.choices(own, k=30))) for lang, own in words.items() for _ in range(3)]
    model = fit(spark.createDataFrame([rows[0]] * 3000 + rows, "lang string, text string").coalesce(1), rows=1000)
    assert set(model.languages) == set(words)


@pytest.mark.parametrize("rows", [[], [(None, "a text")], [("en", "12 34"), ("en", None)]])
def test_tables_that_teach_no_language(spark, rows):
    model = fit(spark.createDataFrame(rows, "lang string, text string"))
    found = identify(spark.createDataFrame([(1, "a text"), (2, "12"), (3, None)], "doc_id long, text string"), model).collect()
    assert [tuple(r)[2:] for r in found] == [("und", 0.0, False), ("und", 0.0, True), ("und", 0.0, True)]
