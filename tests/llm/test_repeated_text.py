import hashlib
import random
from collections import Counter

import pytest

from hitlens.llm import repeated_text
from hitlens.llm.repeated_text import document_repeats, remove_repeated


def brute_force(texts):
    data = [(t or "").encode() for t in texts]
    often = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 199):
            if often[d[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        runs = sum(1 for i in range(len(d)) if gone[i] and (not i or not gone[i - 1]))
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def corpus():
    rng = random.Random(19)
    noise = lambda n: "".join(rng.choice("abcdefgh éß") for _ in range(n))
    shared = [noise(n) for n in (199, 200, 201, 260, 700, 1500)]
    texts = [None, "", "a" * 199, "a" * 201, "b" * 200, "ab" * 900, noise(5000), "-" * 4000]
    for _ in range(70):
        texts.append("".join(noise(rng.randint(0, 400)) + rng.choice(shared)[rng.choice([0, 0, 7]) :] for _ in range(rng.randint(1, 4))))
    return texts + texts[-3:] + [texts[20]] * 5


@pytest.mark.parametrize("chunk, bucket", [(1 << 20, 4 << 20), (1500, 3000)])
def test_result_equals_brute_force(spark, tmp_path, monkeypatch, chunk, bucket):
    texts = corpus()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6).write.parquet(f"{tmp_path}/documents.parquet")
    source = compile(open(repeated_text.__file__).read().replace("CHUNK_BYTES = 1 << 20", f"CHUNK_BYTES = {chunk}").replace(
        "BUCKET_BYTES = 4 << 20", f"BUCKET_BYTES = {bucket}"), repeated_text.__file__, "exec")
    scope = {"__name__": "__main__"}  # so that tasks get the functions with these sizes
    exec(source, scope)
    found = {r.doc_id: tuple(r)[1:] for r in scope["document_repeats"](spark, str(tmp_path)).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force(texts)


def test_odd_rows(spark):
    documents = spark.createDataFrame([(None, "x" * 150 + "y" * 150, 1), (2, None, 2), (2, None, 2)], "doc_id long, text string, kept int")
    assert sorted((r.n_bytes, r.n_removed, bytes(r.kept)) for r in remove_repeated(documents).collect()) == [(0, 0, b""), (0, 0, b""), (300, 0, b"x" * 150 + b"y" * 150)]
    assert remove_repeated(documents.limit(0)).collect() == []
