"""Groups of documents whose word shingles are similar, by exact Jaccard similarity.

A document's set holds the hashes of its distinct five-word shingles.  Two sets of
similarity 3/4 or more differ in at most (sum of their sizes) / 7 elements.  Sets of
one size band share a partition of the hash domain; every non-empty part gives a
signature of the elements in it.  Each difference spoils one part, so of any
(differences + 1) parts enumerated in a common order, one is equal in both sets:
similar sets always share a signature, and none is lost.  Shared signatures name
candidates, which are compared exactly.

Candidates are compared with one hub of their signature first, and directly only
where that leaves them in different groups, so large groups cost few comparisons.
Direct comparisons go by hub, not by signature: two sets with a long passage in common
share hundreds of signatures, and would be paired once for each.
The order puts parts with many elements first, as unlike documents hardly share these,
and parts made of common shingles last, so that widespread passages pair few of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitlens.llm import keyfilter
from hitlens.llm.components import connected_components
from hitlens.llm.texts import BASE, U64, mix, text_slices, word_hashes
from hitlens.operators.sizing import broadcast_if_small
from hitlens.session import checkpoint, scratch_tables

SHINGLE_WORDS = 5
BAND_RATIO = 2
LEAST_PARTS = 64
#: Common shingles only order the signatures; they are those that several of about so many texts have.
COMMON_SAMPLE = 4000
COMMON_TEXTS = 4
COMMON_BITS = 22
SIGNATURE_BITS = range(27, 30)  # of the filter of shared signatures, by the number of sets
BITS_PER_SET = 512
COUNTED_BITS = 40  # of a signature; chance repeats among these only let more signatures through the filter
#: So many classes of hashes are told apart when sets are sketched.  Sets of this size and more
#: have a finer sketch too, which grows with them: with few classes, all large sets look alike.
CLASSES = 1024
SKETCH = "struct<" + ", ".join(f"p{k}: bigint" for k in range(CLASSES // 64)) + ", fine: array<bigint>>"
BROADCAST_ROWS = 500_000  # of two numbers
BROADCAST_SKETCH_BYTES = 8_000_000  # a sketch has 128 bytes and more, up to a byte for every two elements of a large set


def similar(shared, first, second):
    """Whether 100 * intersection >= 75 * union, from the sizes of intersection and sets."""
    return 100 * shared >= 75 * (first + second - shared)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, shingle hashes, where each row's begin) for runs of rows; hashes ascend within a row.

    Shorter texts have all their words as one shingle, texts without words none.
    """
    for first, end, data, starts in text_slices(texts):
        words, begin = word_hashes(data, starts)
        count = np.diff(begin)
        owner = np.repeat(np.arange(end - first), count)
        hashes, owners = [], []
        for size in range(1, SHINGLE_WORDS + 1):
            if size == SHINGLE_WORDS:
                at = np.flatnonzero(owner[: len(owner) - size + 1] == owner[size - 1 :]) if len(owner) >= size else np.empty(0, np.int64)
            else:
                at = begin[:-1][count == size]
            code = np.full(len(at), size, np.uint64)
            for k in range(size):
                code = code * U64(BASE) + words[at + k]
            hashes.append(mix(code))
            owners.append(owner[at])
        hashes, owners = np.concatenate(hashes), np.concatenate(owners)
        order = np.lexsort((hashes, owners))
        hashes, owners = hashes[order], owners[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
        hashes, owners = hashes[new], owners[new]
        yield first, hashes, np.searchsorted(owners, np.arange(end - first + 1))


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Wrapping sums of consecutive runs, empty runs included."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return total[starts[1:]] - total[starts[:-1]]


def set_ids(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each set; among n different sets about n * n / 2**65 pairs are mistaken for equal."""
    return mix(sums(mix(hashes), starts))


def parities(hashes: np.ndarray, starts: np.ndarray, count: int = CLASSES) -> np.ndarray:
    """For each set a row of ``count`` bits, as numbers of 64: whether its elements in each class are odd in number.

    One element more or less changes one bit, so two sets differ in at least as many elements as bits.
    """
    rows = len(starts) - 1
    classes = np.repeat(np.arange(rows), np.diff(starts)) * count + (hashes & U64(count - 1)).astype(np.int64)
    odd = np.bincount(classes, minlength=rows * count).astype(np.uint8) & 1
    return np.packbits(odd.reshape(rows, count), axis=1).view(np.int64)


def fine_parities(hashes: np.ndarray, starts: np.ndarray) -> list[np.ndarray | None]:
    """Parities of two to four classes an element, in a power of two; None for sets of less than CLASSES elements."""
    return [parities(hashes[a:b], np.array([0, b - a]), 2 << int(b - a).bit_length())[0] if b - a >= CLASSES else None
            for a, b in zip(starts[:-1], starts[1:])]


def signatures(hashes: np.ndarray, starts: np.ndarray, common: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """(row, signature) for all rows' sets: enough parts, in a common order, to meet every similar set.

    A set meets sets of its own size band; one just above the band's lower edge also
    those of the band below.  A set with too few non-empty parts gives all of them and
    one signature more, which all such sets of the band share.
    """
    size = np.diff(starts)
    rare = np.ones(len(hashes), bool) if common is None else ~keyfilter.maybe_present(common, hashes)
    own = np.zeros(len(size), np.int64)
    while (size >= BAND_RATIO ** (own + 1)).any():
        own += size >= BAND_RATIO ** (own + 1)
    rows, found = [], []
    for band in range(int(own.max(initial=0)) + 1):
        low, high = BAND_RATIO**band, BAND_RATIO ** (band + 1)
        member = (size > 0) & ((own == band) | (own == band + 1) & (3 * size < 4 * high))
        if not member.any():
            continue
        partner = np.where(own == band, size * 4 // 3, high - 1)  # the largest similar set met in this band
        wanted = (size + partner) // 7 + 1
        parts = max(LEAST_PARTS, 10 * low // 11)
        at = np.flatnonzero(np.repeat(member, size))
        row = np.repeat(np.arange(len(size)), size)[at]
        part = (hashes[at] >> U64(32)) * U64(parts) >> U64(32)
        edge = np.flatnonzero(np.diff(row, prepend=-1).astype(bool) | np.diff(part.view(np.int64), prepend=-1).astype(bool))
        code = mix(np.add.reduceat(mix(hashes[at] + U64(band)), edge) + part[edge])
        widespread = ~np.logical_or.reduceat(rare[at], edge)
        owner = row[edge]
        elements = np.diff(edge, append=len(at))
        order = np.lexsort((code, -elements, widespread, owner))
        code, owner = code[order], owner[order]
        begin = np.searchsorted(owner, np.arange(len(size) + 1))
        keep = np.arange(len(owner)) - begin[owner] < wanted[owner]
        thin = np.flatnonzero(member & (np.diff(begin) < wanted))
        rows += [owner[keep], thin]
        found += [code[keep], np.full(len(thin), mix(np.array([band], np.uint64))[0])]
    return (np.concatenate(rows), np.concatenate(found)) if rows else (np.empty(0, np.int64), np.empty(0, np.uint64))


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def new_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(hashes, starts, ids) of the sets in a task's texts; a set met before in the task is left empty."""
    seen: set[int] = set()
    for batch in batches:
        for _, hashes, starts in shingle_sets(batch.column(0)):
            ids = set_ids(hashes, starts)
            size = np.diff(starts)
            new = size > 0
            for row in np.flatnonzero(new):
                new[row] = (key := int(ids[row])) not in seen
                seen.add(key)
            hashes = hashes[np.repeat(new, size)]
            yield hashes, np.concatenate([[0], np.cumsum(size * new)]), ids


def may_link(a: str, b: str) -> Column:
    """Whether the sizes and sketches of two sets, in columns of these names, allow a similarity of 3/4."""
    size = lambda side: F.col(f"{side}.size")
    changed = sum((F.bit_count(F.col(f"{a}.sketch.p{k}").bitwiseXOR(F.col(f"{b}.sketch.p{k}"))) for k in range(CLASSES // 64)), F.lit(0))
    near = (4 * F.least(size(a), size(b)) >= 3 * F.greatest(size(a), size(b))) & (7 * changed <= size(a) + size(b))
    return near & (7 * F.coalesce(_finely_changed(F.col(f"{a}.sketch.fine"), F.col(f"{b}.sketch.fine")), F.lit(0)) <= size(a) + size(b))


def _finely_changed(a: Column, b: Column) -> Column:
    """How many bits of two fine sketches differ, with the classes of the smaller one; null if a set has none."""
    def halved(bits, other):
        half = F.shiftright(F.size(bits), 1)
        return F.when(F.size(bits) > F.size(other), F.zip_with(F.slice(bits, F.lit(1), half), F.slice(bits, half + 1, half), lambda x, y: x.bitwiseXOR(y))).otherwise(bits)

    return F.aggregate(F.zip_with(halved(a, b), halved(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits)


def broadcast_if_light(sketches: DataFrame) -> DataFrame:
    """``broadcast(sketches)`` when all together they take few bytes, else ``sketches`` unchanged."""
    numbers = sketches.agg(F.sum(CLASSES // 64 + F.greatest(F.size("sketch.fine"), F.lit(0)))).first()[0] or 0
    return F.broadcast(sketches) if 8 * numbers <= BROADCAST_SKETCH_BYTES else sketches


def connected_sets(texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """(node, label) for every set, by its hash, that is similar to another one; linked sets share the label.

    ``texts`` has the one column ``text``; ``sketches`` has the id, size and sketch of every set.
    """
    with scratch_tables(texts.sparkSession, "similar") as store:
        return checkpoint(_connected_sets(texts, sketches, store))


def _connected_sets(texts: DataFrame, sketches: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    sets = max(sketches.count(), 1)
    share = min(1.0, COMMON_SAMPLE / sets)

    def shingles(batches):
        for hashes, _, _ in new_sets(batches):
            yield pa.RecordBatch.from_arrays([_long(hashes)], ["shingle"])

    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))
    common = keyfilter.build(sample.mapInArrow(shingles, "shingle long").groupBy("shingle").count().where(F.col("count") >= COMMON_TEXTS), "shingle", COMMON_BITS)

    def only_signatures(batches):
        for hashes, starts, _ in new_sets(batches):
            yield pa.RecordBatch.from_arrays([_long(signatures(hashes, starts, common)[1] & U64((1 << COUNTED_BITS) - 1))], ["signature"])

    bits = min(max((sets * BITS_PER_SET).bit_length() - 1, SIGNATURE_BITS[0]), SIGNATURE_BITS[-1])
    shared = keyfilter.build(texts.mapInArrow(only_signatures, "signature long").groupBy("signature").count().where("count > 1"), "signature", bits)

    def shared_signatures(batches):
        for hashes, starts, ids in new_sets(batches):
            row, code = signatures(hashes, starts, common)
            at = keyfilter.maybe_present(shared, code)
            yield pa.RecordBatch.from_arrays([_long(code[at]), _long(ids[row[at]])], ["signature", "id"])

    # sets that share a signature share its hub too, and similar ones share many signatures but few hubs
    found = texts.mapInArrow(shared_signatures, "signature long, id long").repartition("signature").distinct()
    hub = F.min("id").over(Window.partitionBy("signature"))
    members = store(found.select("id", hub.alias("hub")).where("id <> hub").distinct())

    def links_among(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that are similar; only the sets in them leave the scan of the texts."""
        pairs = store(pairs.distinct())
        if pairs.isEmpty():
            return pairs
        wanted = keyfilter.build(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id")

        def wanted_sets(batches):
            for hashes, starts, ids in new_sets(batches):
                lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), _long(hashes))
                rows = np.flatnonzero(keyfilter.maybe_present(wanted, ids) & (np.diff(starts) > 0))
                yield pa.RecordBatch.from_arrays([_long(ids[rows]), lists.take(pa.array(rows))], ["id", "shingles"])

        return store(linked(pairs, texts.mapInArrow(wanted_sets, "id long, shingles array<long>").groupBy("id").agg(F.first("shingles").alias("shingles"))))

    # most sets share no signature, so their sketches stay where they are
    candidates = broadcast_if_small(members.select(F.explode(F.array("id", "hub")).alias("id")).distinct(), BROADCAST_ROWS)
    known = broadcast_if_light(store(sketches.join(candidates, "id", "left_semi")))
    x, y = (known.withColumnRenamed("id", f"{side}_id").alias(side) for side in ("x", "y"))
    pairs = members.select(F.col("hub").alias("a"), F.col("id").alias("b"))
    links = links_among(pairs.join(x, F.col("a") == F.col("x_id")).join(y, F.col("b") == F.col("y_id")).where(may_link("x", "y")).select("a", "b"))
    groups = store(connected_components(links))

    # what a shared hub leaves in different groups is compared directly
    rest = members.join(groups, F.col("id") == F.col("node"), "left").select("id", "hub", F.coalesce("label", "id").alias("label"))
    split = rest.groupBy("hub").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high").select("hub")
    left = store(rest.join(split, "hub").join(known, "id"))
    pairs = left.alias("x").join(left.alias("y"), (F.col("x.hub") == F.col("y.hub")) & (F.col("x.label") < F.col("y.label")) & may_link("x", "y"))
    more = links_among(pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))
    return groups if more.isEmpty() else connected_components(links.union(more))


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar."""
    pairs = broadcast_if_small(pairs, BROADCAST_ROWS)  # then the sets of one side need no shuffle
    first, second = (sets.select(F.col("id").alias(f"{side}_id"), F.col("shingles").alias(f"{side}_set")) for side in ("a", "b"))
    return pairs.join(first, F.col("a") == F.col("a_id")).join(second, F.col("b") == F.col("b_id")).where(
        similar(F.size(F.array_intersect("a_set", "b_set")), F.size("a_set"), F.size("b_set"))).select("a", "b")


def similar_documents(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id) for every row of whole texts.

    ``component_id`` is the smallest key that a document reaches by links of similarity
    3/4 or more, itself included.  Texts without words link with nothing.  Rows without
    a key get their group's id too, if it has one.
    """
    texts = documents.select(F.col(f"`{key}`").alias("key"), F.col(text).cast("string").alias("text"))

    def described(batches):
        for batch in batches:
            first = 0
            for first, hashes, starts in shingle_sets(batch.column(1)):
                ids = _long(set_ids(hashes, starts))
                sketch = pa.StructArray.from_arrays(
                    [*(pa.array(bits) for bits in parities(hashes, starts).T), pa.array(fine_parities(hashes, starts), pa.list_(pa.int64()))],
                    [*(f"p{k}" for k in range(CLASSES // 64)), "fine"])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(ids)), pa.array(np.diff(starts)), ids, sketch], ["key", "size", "set_id", "sketch"])

    rows = checkpoint(texts.mapInArrow(described, f"key {texts.schema['key'].dataType.simpleString()}, size long, set_id long, sketch {SKETCH}"))
    classes = checkpoint(rows.where("size > 0").groupBy("set_id").agg(F.min("key").alias("least"), F.first("size").alias("size"), F.first("sketch").alias("sketch")))
    groups = connected_sets(texts.select("text"), classes.select(F.col("set_id").alias("id"), "size", "sketch"))
    classes = classes.join(groups, F.col("set_id") == F.col("node"), "left").select("set_id", "least", F.coalesce("label", "set_id").alias("label"))
    least = classes.groupBy("label").agg(F.min("least").alias("component_id"))
    named = checkpoint(classes.join(least, "label").select(F.col("set_id").alias("id"), "component_id"))
    return rows.join(named, (F.col("set_id") == F.col("id")) & (F.col("size") > 0), "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Set size and group of every document."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
