"""Benchmark passages that leaked into documents, found through changed words too.

Spaced seeds are hashes of a few neighbouring words, of which a fixed mask leaves some
out, so a word that was changed there doesn't matter.  Seeds of benchmark items and of
documents are joined.  Where an item and a document share a seed, their word sequences are
laid over each other and compared: a leak is a stretch in which nearly all words agree.
Items shorter than a seed are looked for as a whole.

A filter made from the benchmark's seeds tells which places of a document can hit at all;
only their surroundings, as wide as the longest item, leave the scan of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.llm import keyfilter
from hitlens.llm.texts import BASE, U64, mix, text_slices, word_hashes
from hitlens.session import checkpoint

#: 1: the word counts, 0: it may differ.
MASKS = ("1110111", "1101011", "1011101")
SPAN = 7
#: A leak has at least so many agreeing words (or nine tenths of a shorter item) ...
LEAST_WORDS = 10
#: ... and a changed word must be outweighed by so many that agree.
CHANGE_COST = 2
#: The filter has a thousand bits for each seed, between 4 and 64 MB in all.
FILTER_BITS = (25, 29)
#: Benchmarks up to this size go to every task; larger ones are shuffled.
BROADCAST_BYTES = 32 << 20


def seeds(words: np.ndarray, begin: np.ndarray, masks: tuple[str, ...] = MASKS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, seed hashes) for each of some equally long masks, over texts whose words start at ``begin``."""
    text_end = np.repeat(begin[1:], np.diff(begin))
    places = np.flatnonzero(np.arange(len(words)) + len(masks[0]) <= text_end)
    for mask in masks:
        code = np.full(len(places), int(mask, 2), np.uint64)
        for k, counts in enumerate(mask):
            if counts == "1":
                code = code * U64(BASE) + words[places + k]
        yield places, mix(code)


def _longs(lists: list[np.ndarray]) -> pa.Array:
    values = np.concatenate(lists) if lists else np.empty(0, np.uint64)
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def item_seeds(words: np.ndarray) -> np.ndarray:
    """The different seeds of an item; one that is shorter than a seed has a single hash of all its words."""
    if not len(words):
        return words
    masks = MASKS if len(words) >= SPAN else ("1" * len(words),)
    return np.unique(np.concatenate([code for _, code in seeds(words, np.array([0, len(words)]), masks)]))


def item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item, words, seeds) of benchmark texts."""
    for batch in batches:
        for first, end, data, starts in text_slices(batch.column(1)):
            words, begin = word_hashes(data, starts)
            items = np.split(words, begin[1:-1])
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), _longs(items), _longs([item_seeds(item) for item in items])], ["item", "words", "seeds"])


def maybe_known(known: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Where both halves of a seed hash may be in the filter."""
    at = np.flatnonzero(keyfilter.maybe_present(known, code))
    return at[keyfilter.maybe_present(known, code[at] >> U64(32))]


def hit_regions(known: np.ndarray, reach: int, short: list[int]):
    """A task over (key, text): the stretches of words that may hold an item, with their seeds.

    Those are ``reach`` words to either side of seeds that may be known, joined where they
    meet, and the first of all equal stretches of ``short`` lengths that may be whole items.
    """

    def known_seeds(words: np.ndarray, begin: np.ndarray, masks: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = [(place[at], code[at]) for place, code in seeds(words, begin, masks) for at in [maybe_known(known, code)]]
        place, code = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(place, kind="stable")
        return np.searchsorted(begin, place[order], "right") - 1, place[order], code[order]

    def stretches(words: np.ndarray, begin: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray]]:
        row, place, code = known_seeds(words, begin, MASKS)
        new = np.flatnonzero((np.diff(place, prepend=-2 * reach - 1) > 2 * reach) | (np.diff(row, prepend=-1) > 0))
        for i, j in zip(new, np.append(new[1:], len(place))):
            yield row[i], max(place[i] - reach, begin[row[i]]), min(place[j - 1] + SPAN + reach, begin[row[i] + 1]), np.unique(code[i:j])
        for length in short:
            row, place, code = known_seeds(words, begin, ("1" * length,))
            order = np.lexsort((place, code, row))
            first = (np.diff(row[order], prepend=-1) > 0) | np.append(True, code[order][1:] != code[order][:-1])[: len(order)]
            for i in order[first]:
                yield row[i], place[i], place[i] + length, code[i : i + 1]

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, starts in text_slices(batch.column(1)):
                words, begin = word_hashes(data, starts)
                found = list(stretches(words, begin))
                if found:
                    row, low, high, codes = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(first + np.array(row))), pa.array(np.array(low) - begin[list(row)]), _longs([words[i:j] for i, j in zip(low, high)]), _longs(codes)],
                        ["key", "at", "words", "seeds"])

    return regions


def shared_shifts(item: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Every place of the item's first word at which a seed of the item lies on an equal one of the words."""
    if len(item) < SPAN:
        return np.zeros(1, np.int64)
    found = np.zeros(len(item) + len(words), bool)
    for (item_place, item_code), (place, code) in zip(*(seeds(x, np.array([0, len(x)])) for x in (item, words))):
        order = np.argsort(code)
        low, high = (np.searchsorted(code[order], item_code, side) for side in ("left", "right"))
        for k in np.flatnonzero(low < high):
            found[place[order[low[k] : high[k]]] - item_place[k] + len(item)] = True
    return np.flatnonzero(found) - len(item)


def best_stretch(item: np.ndarray, words: np.ndarray, shift: int) -> tuple[int, int, int]:
    """(start in words, end, agreeing words) of the best stretch with the item's first word at ``shift``."""
    low, high = max(0, shift), min(len(words), shift + len(item))
    equal = item[low - shift : high - shift] == words[low:high]
    score = np.concatenate([[0], np.cumsum(np.where(equal, 1, -CHANGE_COST))])
    least = np.minimum.accumulate(score)
    end = int((score - least).argmax())
    start = int(score[: end + 1].argmin())
    return low + start, low + end, int(equal[start:end].sum())


def longest_stretch(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """The best stretch with most agreeing words over all shared shifts; of equal ones the first, then the longest."""
    return max((best_stretch(item, words, int(shift)) for shift in shared_shifts(item, words)), key=lambda s: (s[2], -s[0], s[1]), default=(0, 0, 0))


def find_leaks(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """(key, item, start, end, words): the longest leak of each benchmark item in each document.

    ``start`` and ``end`` count words of the whole document, ``words`` those that agree.
    Case is ignored.  Items of fewer than ten words must agree in every word.  Null and empty
    texts have no words and no leaks.  Documents with equal keys count as one, and so do
    items.  A passage that repeats within an item or a document costs no more rows than one
    that doesn't, as shifts are found where the two texts are compared.
    """
    items = checkpoint(benchmark.select(F.col(f"`{item}`").alias("item"), F.col(text).cast("string").alias("text")).mapInArrow(
        item_words, f"item {benchmark.schema[item].dataType.simpleString()}, words array<long>, seeds array<long>"
    ).withColumn("entry", F.monotonically_increasing_id()))
    length = F.size("words")
    total = items.agg(
        F.max(length).alias("longest"), F.sum(F.size("seeds")).alias("seeds"), F.sort_array(F.collect_set(F.when(length.between(1, SPAN - 1), length))).alias("short"),
        F.sum(8 * (length + F.size("seeds")) + F.coalesce(F.octet_length(F.col("item").cast("string")), F.lit(0))).alias("bytes")).first()
    sent = F.broadcast if (total.bytes or 0) <= BROADCAST_BYTES else lambda rows: rows
    told = items.select("entry", F.explode("seeds").alias("seed"))
    least, most = FILTER_BITS
    halves = told.select(F.explode(F.array("seed", F.shiftrightunsigned("seed", 32))).alias("half"))
    known = keyfilter.build(halves, "half", min(most, max(least, (1024 * (total.seeds or 0)).bit_length())))
    regions = checkpoint(documents.select(F.col(f"`{key}`").alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(
        hit_regions(known, total.longest or 0, total.short), f"key {documents.schema[key].dataType.simpleString()}, at long, words array<long>, seeds array<long>"
    ).withColumn("region", F.monotonically_increasing_id()))
    pairs = regions.select("region", F.explode("seeds").alias("seed")).join(sent(told), "seed").select("region", "entry").distinct()

    @F.arrow_udf("struct<start: bigint, end: bigint, words: bigint>")
    def compare(item: pa.Array, words: pa.Array) -> pa.Array:
        flat = lambda lists, i: lists[i].values.to_numpy().view(np.uint64)
        found = [longest_stretch(flat(item, i), flat(words, i)) for i in range(len(item))]
        return pa.StructArray.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in range(3)], ["start", "end", "words"])

    laid = pairs.join(regions.select("region", "key", "at", "words"), "region").join(sent(items.select("entry", "item", F.col("words").alias("item_words"))), "entry")
    found = laid.select("key", "at", "item", F.size("item_words").alias("length"), compare("item_words", "words").alias("s"))
    found = found.where(F.col("s.words") >= F.least(F.lit(LEAST_WORDS), F.ceil(F.col("length") * 0.9)))
    longest = found.groupBy("key", "item").agg(F.max(F.struct("s.words", (-F.col("at") - F.col("s.start")).alias("first"), (F.col("at") + F.col("s.end")).alias("end"))).alias("s"))
    return longest.select(F.col("key").alias(key), F.col("item").alias(item), (-F.col("s.first")).alias("start"), "s.end", "s.words")


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, for all documents."""
    read = lambda table: spark.read.parquet(f"{root}/{table}.parquet")
    return find_leaks(read("documents").select("doc_id", "text"), read("benchmark").select("item_id", "text"))
