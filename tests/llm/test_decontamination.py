import math
import random

from hitlens.llm.decontamination import find_leaks, leaked_benchmark_items


def leaks_by_trying_every_place(documents, items):
    """The longest stretch of each item in each document: agreeing words count 1, others -2."""
    found = {}
    for doc, text in documents:
        words = (text or "").lower().split()
        for item, passage in items:
            passage = (passage or "").lower().split()
            best = (0, 0, 0)
            for shift in range(-len(passage), len(words)):
                score = least = top = 0
                start = origin = max(shift, 0)
                stretch = (start, start)
                for at in range(origin, min(len(words), shift + len(passage))):
                    score += 1 if words[at] == passage[at - shift] else -2
                    if score - least > top:
                        top, stretch = score - least, (start, at + 1)
                    if score < least:
                        least, start = score, at + 1
                agree = sum(words[at] == passage[at - shift] for at in range(*stretch))
                best = max(best, (agree, -stretch[0], stretch[1]))
            if best[0] and best[0] >= min(10, math.ceil(0.9 * len(passage))):
                found[doc, item] = (-best[1], best[2], best[0])
    return found


def test_same_leaks_as_trying_every_place(spark):
    """Made up for the test: leaked passages have a word changed every four to six words, so no seven neighbouring words are intact."""
    rng = random.Random(17)
    word = lambda: f"w{rng.randrange(3000)}"
    items = [(i, " ".join(word() for _ in range(length))) for i, length in enumerate([1, 2, 4, 6, 6, 7, 8, 9, 10, 12, 20, 20, 35, 45, 90])]
    items += [(20, "la " * 12), (21, "one two three " * 8), (22, None), (23, " "), (24, "w1 w1"), (25, items[12][1])]
    documents = [(1000, None), (1001, ""), (1002, items[9][1][:12]), (1003, "LA " * 300), (1004, "x " + "one two three " * 90), (1005, "w1 w1 " * 50)]
    for doc in range(60):
        words = [word() for _ in range(rng.choice([0, 5, 150]))]
        for item in rng.sample(range(15), rng.choice([0, 2, 3])):
            passage = items[item][1].upper().split()
            at = rng.randint(3, 5)
            while doc % 2 and len(passage) >= 20 and at < len(passage):
                passage[at] = "changed"
                at += rng.randint(4, 6)
            place = rng.randint(0, len(words))
            words[place:place] = passage
        documents.append((doc, " ".join(words)))
    found = find_leaks(spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "1 as words", "2 as key", "3 as item").repartition(3),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = leaks_by_trying_every_place(documents, items)
    assert {(r.doc_id, r.item_id): (r.start, r.end, r.words) for r in found} == expected and len(found) == len(expected)
    assert sum(words < end - start for start, end, words in expected.values()) > 8


def test_odd_tables(spark, sf_tiny):
    documents = spark.createDataFrame([(None, "a b c d e f g h i j k l"), (1, "x")] * 2, "doc_id long, text string")
    items = spark.createDataFrame([(None, "a b c d e f g h i j k l"), (5, "A b c d e f g h i j k l")], "item_id long, text string")
    assert sorted(map(tuple, find_leaks(documents, items).collect()), key=repr) == [(None, 5, 0, 12, 12), (None, None, 0, 12, 12)]
    assert find_leaks(documents.limit(0), items).collect() == find_leaks(documents, items.limit(0)).collect() == []
    assert leaked_benchmark_items(spark, sf_tiny).count() > 0
