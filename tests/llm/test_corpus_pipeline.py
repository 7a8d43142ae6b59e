import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_takes_effect(spark, sf_tiny, tmp_path):
    english = spark.read.parquet(os.path.join(sf_tiny, "documents.parquet")).where("lang = 'en' and length(text) > 400").limit(60)
    item = spark.read.parquet(os.path.join(sf_tiny, "benchmark.parquet")).where("length(text) > 200").first().text
    base = english.orderBy("doc_id").first().text
    extra = [(900001, base + " and more", "en"), (900002, base[: len(base) // 2] + " " + item, "en"), (900003, "Write to a.person@mail.example now. " + base[len(base) // 2 :], "en"),
             (900004, "12 34 !!", "en"), (None, None, None)]  # made up for the test
    rows = spark.createDataFrame(extra, "doc_id long, text string, lang string").selectExpr("*", "'made' as source", "length(text) as n_chars")
    english.unionByName(rows.withColumn("n_chars", rows.n_chars.cast("long"))).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(os.path.join(sf_tiny, "benchmark.parquet")).write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not {900001, 900002, 900004, None} & set(found)
    assert found[900003].text.startswith("Write to [EMAIL] now.") and found[900003].n_chars == len(found[900003].text)
    assert all(r.intact and r.n_tokens * 4 == len(r.token_ids) for r in found.values()) and len(found) > 30


def test_one_of_similar_rows_stays_whatever_their_ids(spark, tmp_path):
    words = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(7, words("a"))] * 3 + [(None, words("b"))] * 3 + [(5, words("c")), (6, words("c") + " more"), (6, words("d")), (None, words("d") + " more"), (8, ""), (8, ""), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(f"{tmp_path}/documents")
    documents = spark.read.parquet(f"{tmp_path}/documents")
    found = corpus_pipeline.keep_one_of_similar(spark, documents, str(tmp_path))
    expected = [(7, words("a")), (None, words("b")), (5, words("c")), (6, words("d")), (8, ""), (8, ""), (None, None)]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr) and found.columns == documents.columns


@pytest.mark.parametrize("kept", ["false", "true"])
def test_empty_and_unlabelled_tables_with_clashing_columns(spark, sf_tiny, tmp_path, kept):
    """Without labels no language is known, so all documents with letters stay."""
    extra = ["digest", "_digest", "row", "file", "place", "key", "score", "rejected", "lang_pred", "_text", "_file", "token_ids", "decoded"]
    documents = spark.read.parquet(os.path.join(sf_tiny, "documents.parquet")).limit(40).where(kept).withColumn("lang", F.lit(None).cast("string"))
    documents.select("*", *(F.lit(7).alias(name) for name in extra)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(os.path.join(sf_tiny, "benchmark.parquet")).write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert {"digest", "_digest", "row", "key", "score", "n_tokens", "intact"} <= set(found.columns)
    assert found.where("digest <> 7 or score <> 7 or not intact").count() == 0 and found.isEmpty() == (kept == "false")
