"""Prepares a corpus of documents for training, stage by stage.

``run(spark, root)`` takes the documents under ``root`` through all STAGES.  Each stage
is a function of (spark, documents, root); its result is written as Parquet and read
again as the next one's documents, so a lost executor never costs more than one stage.
All stages but the last return the columns of the documents they get.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.llm import byte_pairs, decontamination, jaccard_join, language_id, personal_data
from hitlens.operators.sizing import broadcast_if_small
from hitlens.session import checkpoint, fresh_dir

BROADCAST_ROWS = 500_000  # keys of dropped documents
LEAKED_WORDS = 5  # shorter benchmark items, such as a name, stand in clean documents too


def packed(documents: DataFrame, *more: Column) -> DataFrame:
    """The text, with each document as one column ``row``, so that no column of the table can clash with an added one."""
    return documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"), F.col("text"), *more)


def unpacked(rows: DataFrame) -> DataFrame:
    return rows.select("row.*")


def keep_known_languages(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Drops documents without letters and those unlike the texts of every labelled language.

    Where nothing is labelled, all documents with letters stay.
    """
    return unpacked(language_id.identify(packed(documents), language_id.fit(documents)).where(~F.col("rejected")))


def keep_one_of_similar(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of similar ones: the one with the smallest doc_id, or without any, the first row.

    Documents are told apart by their place in the Parquet files they are read from, as
    ids may repeat or be null.  Those without words stay.
    """
    placed = packed(documents, F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    key = F.struct(F.col("row.doc_id").isNull().alias("missing"), "row.doc_id", "file", "place")
    groups = jaccard_join.similar_documents(placed.select(key.alias("key"), "text"), "key")
    dropped = groups.where("key <> component_id").select("key.file", "key.place")
    return unpacked(placed.join(broadcast_if_small(dropped, BROADCAST_ROWS), ["file", "place"], "left_anti"))


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item, of five words or more.

    Documents of equal texts share their fate, and null texts stay.
    """
    keyed = packed(documents, F.md5("text").alias("digest"))
    found = decontamination.find_leaks(keyed, spark.read.parquet(f"{root}/benchmark.parquet"), key="digest")
    leaks = checkpoint(found.where(F.col("words") >= LEAKED_WORDS).select("digest").distinct())
    return unpacked(keyed.join(broadcast_if_small(leaks, BROADCAST_ROWS), "digest", "left_anti"))


def mask_personal_data(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Masks personal identifiers in the texts and counts their characters anew."""
    return personal_data.redact(documents).withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Adds token ids and their count, and whether decoding them gives the text back; null texts have no tokens.

    Columns named token_ids, n_tokens or intact are replaced.
    """
    model = byte_pairs.BytePairModel(byte_pairs.default_tokenizer())
    rows = byte_pairs.encode_and_decode(packed(documents), model)
    kept = [F.col(f"row.`{c}`") for c in documents.columns if c.lower() not in ("token_ids", "n_tokens", "intact")]
    return rows.select(*kept, "token_ids", "n_tokens", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("intact"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("byte-pair encoding", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The documents under ``root`` after all stages."""
    documents, folder = spark.read.parquet(f"{root}/documents.parquet"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, documents, root).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
