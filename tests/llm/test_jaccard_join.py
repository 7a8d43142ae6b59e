import random
import re
from contextlib import contextmanager

import numpy as np

from hitlens.llm import jaccard_join
from hitlens.llm.components import connected_components
from hitlens.llm.jaccard_join import document_groups, signatures, similar, similar_documents
from hitlens.session import scratch_tables


def brute_force(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and similar(len(a & sets[j]), len(a), len(sets[j])):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return [(i, len(s), label[i]) for i, s in enumerate(sets)]


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return words


def test_groups_equal_brute_force(spark, tmp_path):
    rng = random.Random(13)
    texts = [None, "", " \n ", "One two", "one TWO", "a", "a b c d e", "a b c d e", "A b c d e f"]
    passage = [f"p{i}" for i in range(40)]
    for _ in range(60):
        base = [f"w{rng.randrange(10**6)}" for _ in range(int(2 ** rng.uniform(2, 10)))]
        for _ in range(rng.choice([1, 2, 3, 12])):
            words = edited(rng, base, rng.choice([0, 1, 2, len(base) // 40, len(base) // 30, len(base) // 20]))
            texts.append(" ".join(words[: rng.choice([len(words), len(words) * 4 // 5, len(words) * 9 // 10])] + passage * rng.choice([0, 0, 1])))
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = document_groups(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == brute_force(texts)


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(3)
    for size in [1, 2, 3, 4, 5, 7, 11, 16, 21, 40, 63, 64, 85, 150, 255, 256, 340, 700, 1500]:
        for _ in range(60):
            most = size // 3 if rng.random() < 0.5 else 0  # grown only, or changed in place
            common = rng.integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2)
            other = np.concatenate([common, rng.integers(0, 2**63, most, dtype=np.uint64)]) if most else np.concatenate(
                [common[size // 7 :], rng.integers(0, 2**63, size // 7, dtype=np.uint64)])
            a, b = np.unique(common), np.unique(other)
            if similar(len(np.intersect1d(a, b)), len(a), len(b)):
                row, code = signatures(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), None)
                assert set(code[row == 0]) & set(code[row == 1]), size


def test_similar_sets_of_two_size_bands_share_a_signature():
    rng = np.random.default_rng(8)
    for small, large in [(3, 4), (6, 8), (7, 9), (15, 20), (31, 41)]:
        for _ in range(3000):
            b = rng.integers(0, 2**63, large, dtype=np.uint64) * np.uint64(2)
            a, b = np.sort(b[:small]), np.sort(b)
            row, code = signatures(np.concatenate([a, b]), np.array([0, small, small + large]), None)
            assert set(code[row == 0]) & set(code[row == 1]), (small, large)


def test_odd_tables(spark):
    rows = [(None, "x y z"), (7, "x y z"), (7, "x y z"), (None, "alone here"), (None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as size", "'k' as key")
    assert sorted(map(tuple, similar_documents(documents).collect()), key=repr) == sorted(
        [(None, 1, 7), (7, 1, 7), (7, 1, 7), (None, 1, None), (None, 0, None)], key=repr)
    assert similar_documents(documents.limit(0)).collect() == []


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(5, 5), (3, 2)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_many_short_unlike_texts_with_one_passage(spark):
    rng = random.Random(21)
    passage = [f"p{i}" for i in range(40)]
    texts = [" ".join([f"w{rng.randrange(10**6)}" for _ in range(rng.randint(10, 30))] + passage) for _ in range(400)]
    texts += [texts[0] + " more", texts[7] + " and more"]
    found = similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == brute_force(texts)


def test_a_long_common_passage_names_each_candidate_once_per_hub(spark, monkeypatch):
    rng = random.Random(5)
    passage = [f"p{i}" for i in range(300)]
    texts = [" ".join([f"w{rng.randrange(10**6)}" for _ in range(150)] + passage) for _ in range(60)]
    stored = []

    @contextmanager
    def counted(session, label):
        with scratch_tables(session, label) as store:
            def counting(df):
                stored.append((table := store(df)).count())
                return table
            yield counting

    monkeypatch.setattr(jaccard_join, "scratch_tables", counted)
    found = similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == brute_force(texts)
    assert max(stored) <= 60 * 60 // 2


def test_sketches_tell_large_unlike_sets_apart(spark):
    rng = np.random.default_rng(4)
    one, other = (np.unique(rng.integers(0, 2**63, size, dtype=np.uint64)) for size in (2040, 2060))
    grown = np.union1d(one, other[:30])  # has a sketch of twice as many classes
    rows = []
    for name, hashes in [("one", one), ("other", other), ("grown", grown)]:
        starts = np.array([0, len(hashes)])
        coarse = jaccard_join.parities(hashes, starts)[0].tolist()
        rows.append((name, len(hashes), (*coarse, jaccard_join.fine_parities(hashes, starts)[0].tolist())))
    sets = spark.createDataFrame(rows, f"name string, size long, sketch {jaccard_join.SKETCH}")
    pairs = sets.alias("x").join(sets.alias("y"), jaccard_join.may_link("x", "y")).where("x.name < y.name").select("x.name", "y.name")
    assert [tuple(r) for r in pairs.collect()] == [("grown", "one")]


def test_few_large_sketches_are_not_broadcast(spark):
    least = ", ".join(f"'p{k}', 0L" for k in range(jaccard_join.CLASSES // 64))
    for rows, numbers, small in ((200, 0, True), (3, 600_000, False)):
        fine = f"array_repeat(0L, {numbers})" if numbers else "cast(null as array<bigint>)"
        sketches = spark.range(rows).selectExpr("id", "id as size", f"named_struct({least}, 'fine', {fine}) as sketch")
        plan = jaccard_join.broadcast_if_light(sketches)._jdf.queryExecution().logical().toString()
        assert ("broadcast" in plan.lower()) == small
    assert "broadcast" in jaccard_join.broadcast_if_light(sketches.limit(0))._jdf.queryExecution().logical().toString().lower()
