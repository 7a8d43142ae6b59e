import random
import zlib

import numpy as np

from hitlens.llm.toxicity import document_toxicity, fit, score, train

# made up for the test: harmless words, and nonsense words that stand for insults
INSULTS = ["grubbo", "snazzik", "plimf", "dworfle"]


def made_up_texts(rng, count, toxic_share):
    for _ in range(count):
        words = [f"w{int(rng.paretovariate(0.7)) % 3000}" for _ in range(rng.randint(5, 300))]
        toxic = rng.random() < toxic_share
        for _ in range(rng.randint(1, 4) if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS).title())
        yield " ".join(words), int(toxic)


def test_unseen_texts_are_told_apart_from_few_labels(spark, tmp_path):
    texts = list(made_up_texts(random.Random(2), 3000, 0.15))
    spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    # every second text has a label, and held-out labels are wrong on purpose: they must not matter
    held = lambda i: zlib.crc32(str(i).encode()) % 5 == 0
    labels = [(i, 1 - toxic if held(i) else toxic) for i, (_, toxic) in enumerate(texts) if i % 2 == 0]
    spark.createDataFrame(labels, "doc_id long, toxic long").write.parquet(f"{tmp_path}/labels.parquet")
    found = document_toxicity(spark, str(tmp_path)).collect()
    assert len(found) == len(texts) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) and r.held_out == held(r.doc_id) for r in found)
    caught = [r.predicted for r in found if r.held_out and texts[r.doc_id][1]]
    wrong = [r.predicted for r in found if r.held_out and not texts[r.doc_id][1]]
    assert np.mean(caught) > 0.9 and np.mean(wrong) < 0.02


def test_toxic_texts_among_the_unlabelled_are_allowed_for():
    rng = np.random.default_rng(4)
    toxic = np.ones((200, 1), np.float32)
    unlabelled = (rng.random((5000, 1)) < 0.2).astype(np.float32)  # all of these are toxic too
    weights, offset = train(toxic, unlabelled, 0.2)
    assert weights[0] + offset > 1 and offset < -2


def test_tables_that_teach_nothing_and_odd_rows(spark):
    documents = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None), (2, "")], "doc_id long, text string").selectExpr("*", "'x' as score", "7 as toxic")
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 0)], "doc_id long, toxic int")
    for given in (labels, labels.limit(0), labels.where("toxic = 1")):
        found = score(documents, fit(documents, given))
        assert found.columns == ["doc_id", "text", "toxic", "score", "predicted"]
        assert [(r.score, r.predicted) for r in found.collect()] == [(0.0, 0)] * 4
    assert score(documents.limit(0), fit(documents.limit(0), labels)).collect() == []
