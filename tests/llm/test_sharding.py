import zlib

import numpy as np

from hitlens.llm.sharding import Permutation, assign_shards, document_shards, write_shards


def test_permutation_is_one_to_one_and_invertible():
    for size in [1, 2, 3, 7, 64, 1000, 4097]:
        permutation = Permutation(size)
        positions = permutation.positions(np.arange(size))
        assert sorted(positions) == list(range(size))
        assert (permutation.rows(positions) == np.arange(size)).all()
    assert (Permutation(1000, 1).positions(np.arange(1000)) != Permutation(1000, 2).positions(np.arange(1000))).any()


def test_shards_are_even_gapless_and_do_not_depend_on_the_layout(spark):
    rows = [(i % 90 if i % 3 else None, "clash") for i in range(300)]
    documents = spark.createDataFrame(rows, "doc_id long, slot string")
    found = [sorted(map(tuple, assign_shards(d, ["doc_id"], 7).collect()), key=repr) for d in (documents.repartition(5), documents.coalesce(1))]
    assert found[0] == found[1] and len(found[0]) == 300
    for shard in range(7):
        slots = sorted(slot for _, s, slot in found[0] if s == shard)
        assert slots == list(range(len(slots))) and len(slots) in (42, 43)
    assert assign_shards(documents.limit(0), ["doc_id"]).collect() == []


def test_document_shards(spark, tmp_path):
    spark.createDataFrame([(1, "é"), (2, None), (2, None), (3, "")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    result = document_shards(spark, str(tmp_path), 2)
    found = sorted((r.doc_id, r.size, r.text_crc32, r.law, r.grown_shard) for r in result.collect())
    assert found == [(1, 3, zlib.crc32("é".encode()), "rows", None), (2, 1, 0, "rows", None), (2, 1, 0, "rows", None), (3, 1, 0, "rows", None)]
    write_shards(result, f"{tmp_path}/shards")
    assert spark.read.parquet(f"{tmp_path}/shards/shard=1").count() == 2
