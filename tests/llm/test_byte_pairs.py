import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from hitlens.llm import byte_pairs


@pytest.fixture(scope="module")
def model():
    return byte_pairs.BytePairModel(byte_pairs.default_tokenizer())


@pytest.fixture(scope="module")
def peer():
    return Tokenizer.from_file(byte_pairs.default_tokenizer())


def texts():
    rng = random.Random(3)
    letters = "abc eéß'sll \n\t 　\u001c漢字🙂1٣½-_<|>\r"
    fixed = ["", " ", "a", "aaaaaaa aaaa", "  two  spaces ", "don't we'll I'M", "<|endoftext|>", "x <|endoftext|>  y<|endoftext|",
             "e" * 3001, "ab" * 2000, "\n\n\n  \n", "�\u0000", "-" * 999 + "=" * 77]
    return fixed + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 200))) for _ in range(300)]


def test_ids_and_text_equal_the_tokenizers_library(model, peer):
    ours = model.encoder()(texts())
    for text, ids in zip(texts(), ours):
        expected = peer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected, repr(text)
        assert model.decode(ids) == peer.decode(expected, skip_special_tokens=False)


def test_odd_rows_and_clashing_columns(spark, model):
    rows = [(1, None, "x"), (2, "", "y"), (3, "the cat", None), (3, "the cat", None), (None, "é", "z")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = byte_pairs.decode(byte_pairs.encode(documents, model), model).collect()
    assert sorted((r.n_tokens, r.decoded) for r in found) == [(0, ""), (0, ""), (1, "é"), (2, "the cat"), (2, "the cat")]
    assert byte_pairs.encode(documents.limit(0), model).collect() == []


def test_one_pass_equals_two_and_needs_one_process(spark, model):
    rows = [(n, text) for n, text in enumerate(texts())] + [(None, None), (3, "the cat"), (3, "the cat")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("token_ids", F.lit(7))
    once = byte_pairs.encode_and_decode(documents, model)
    order = lambda df: sorted(map(tuple, df.select("doc_id", "text", "token_ids", "n_tokens", "decoded").collect()), key=repr)
    assert order(once) == order(byte_pairs.decode(byte_pairs.encode(documents, model), model))
    prepared = corpus_pipeline.encode_tokens(spark, documents, "")
    assert prepared._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_digests_of_a_table(spark, model, peer, tmp_path):
    spark.createDataFrame([(1, "A cat sat."), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in byte_pairs.token_digests(spark, str(tmp_path)).collect()}
    ids = np.array(peer.encode("A cat sat.").ids, "<u4")
    assert found[1].ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
    assert found[1].decoded_sha256 == hashlib.sha256(b"A cat sat.").hexdigest()
    assert found[2].n_tokens == 0 and found[2].ids_sha256 == hashlib.sha256(b"").hexdigest()
