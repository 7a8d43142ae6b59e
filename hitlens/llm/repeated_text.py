"""Removes byte strings of 200 bytes or more that occur more than once in a corpus.

Every 200-byte string is a suffix's beginning, read as two words of 100 bytes.  Its
smallest word, by a hash, is its leading word: equal strings have the same one, and
neighbouring strings mostly share it, so one piece of text of some 250 bytes carries
about 50 suffixes.  Pieces whose leading word occurs once are left out at the start.
The others are range-partitioned by leading word with sampled splitters; each bucket
sorts its suffixes by multikey quicksort, where equal ones become neighbours.  A
leading word at the edge of a bucket may continue in the next one (a widespread
passage fills several), so those suffixes are compared across boundaries as well.

Memory follows fixed chunks, not the length of a text or the size of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.llm import keyfilter
from hitlens.llm.texts import BYTE_CODES, mix, rolled, text_slices
from hitlens.session import checkpoint

WORD = 100
LENGTH = 2 * WORD
CHUNK_BYTES = 1 << 20
BUCKET_BYTES = 4 << 20
FILTER_BITS = 27

PIECES = "digest binary, at long, lead long, piece binary"
FOUND = "digest binary, start long, end long, first long, second long, alone boolean"


def sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    """The least or greatest (``best``) of every ``width`` neighbours, by repeated doubling."""
    step = 1
    while 2 * step <= width:
        values = best(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return best(values[: len(values) - rest], values[rest:]) if rest else values


def chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """(first row, bytes, starts, offset in the text) for runs of rows; a long text comes in overlapping chunks."""
    for first, _, data, starts in text_slices(texts, CHUNK_BYTES):
        if len(data) <= 2 * CHUNK_BYTES:
            yield first, data, starts, 0
        else:
            for at in range(0, len(data) - LENGTH + 1, CHUNK_BYTES):
                part = data[at : at + CHUNK_BYTES + LENGTH - 1]
                yield first, part, np.array([0, len(part)]), at


def leading_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word hashes, each string's leading word, whether the string lies in one text)."""
    words = mix(rolled(BYTE_CODES[data], WORD))
    leads = sliding(words, LENGTH - WORD + 1, np.minimum)
    whole = np.ones(len(leads), bool)
    for edge in starts[1:-1]:
        whole[max(0, edge - LENGTH + 1) : edge] = False
    return words, leads, whole


def lead_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of every place that is a leading word; a text met before in the task is skipped."""
    for _, data, starts, _, _ in new_texts(batches):
        words, leads, whole = leading_words(data, starts)
        # a word leads some string around it if the greatest of their leads is its own hash
        leads = np.pad(np.where(whole, leads, np.uint64(0)), LENGTH - WORD)
        places = words[(sliding(leads, LENGTH - WORD + 1, np.maximum) == words)]
        yield pa.RecordBatch.from_arrays([pa.array(places.view(np.int64))], ["lead"])


def new_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, int, pa.Array]]:
    """``chunks`` of the texts of (digest, text) that are long enough and new to the task, with their digests."""
    seen: set[bytes] = set()
    for batch in batches:
        rows = []
        for row, digest in enumerate(batch.column(0).to_pylist()):
            if digest not in seen:
                seen.add(digest)
                rows.append(row)
        kept = batch.take(pa.array(rows, pa.int64()))
        for first, data, starts, at in chunks(kept.column(1)):
            if len(data) >= LENGTH:
                yield first, data, starts, at, kept.column(0)


def candidate_pieces(known: np.ndarray):
    """A task over (digest, text): pieces of text whose strings share a leading word that may occur elsewhere."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first, data, starts, offset, digests in new_texts(batches):
            _, leads, whole = leading_words(data, starts)
            wanted = whole & keyfilter.maybe_present(known, leads)
            change = np.ones(len(leads), bool)
            change[1:] = (leads[1:] != leads[:-1]) | (wanted[1:] != wanted[:-1])
            begin = np.flatnonzero(change)
            end = np.append(begin[1:], len(leads))
            at = wanted[begin]
            begin, end = begin[at], end[at]
            # long runs of one leading word (as in rows of dashes) are cut too
            parts = [(b, min(b + CHUNK_BYTES // 4, e)) for s, e in zip(begin.tolist(), end.tolist()) for b in range(s, e, CHUNK_BYTES // 4)]
            begin = np.array([b for b, _ in parts], np.int64)
            row = np.searchsorted(starts, begin, "right") - 1
            text = data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [digests.take(pa.array(first + row)), pa.array(begin - starts[row] + offset), pa.array(leads[begin].view(np.int64)),
                 pa.array([text[b : e + LENGTH - 1] for b, e in parts], pa.binary())], ["digest", "at", "lead", "piece"])

    return pieces


def multikey_sort(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The order of two-word keys: by first word, and only where those are equal by the second."""
    order = np.argsort(first, kind="stable")
    key = first[order]
    same = np.zeros(len(key) + 1, bool)
    same[1:-1] = key[1:] == key[:-1]
    tied = np.flatnonzero(same[1:] | same[:-1])
    group = np.cumsum(~same[:-1])[tied]
    inner = np.lexsort((second[order[tied]], group))
    order[tied] = order[tied][inner]
    return order


def compare(digests: list[bytes], at: np.ndarray, leads: np.ndarray, pieces: list[bytes], edges: set[int]) -> pa.RecordBatch:
    """Spans covered by repeated strings, and one row for each distinct string whose leading word is among ``edges``."""
    size = np.fromiter(map(len, pieces), np.int64, len(pieces))
    ends = np.cumsum(size)
    words = mix(rolled(BYTE_CODES[np.frombuffer(b"".join(pieces), np.uint8)], WORD))
    count = size - LENGTH + 1
    owner = np.repeat(np.arange(len(pieces)), count)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    place = (ends - size)[owner] + inner
    first, second = words[place], words[place + WORD]
    order = multikey_sort(first, second)
    equal = np.zeros(len(order) + 1, bool)
    equal[1:-1] = (first[order[1:]] == first[order[:-1]]) & (second[order[1:]] == second[order[:-1]])
    repeated = np.zeros(len(order), bool)
    repeated[order] = equal[1:] | equal[:-1]

    change = np.diff(np.where(repeated, owner, -1), prepend=-1, append=-1) != 0
    edge = np.flatnonzero(change)
    begin, end = edge[:-1], edge[1:]
    begin, end = begin[repeated[begin]], end[repeated[begin]]
    one = order[~equal[:-1]]
    one = one[np.isin(leads[owner[one]], list(edges))]
    where = np.concatenate([begin, one])
    start = at[owner[where]] + inner[where]
    none = pa.nulls(len(begin), pa.int64())
    long = lambda x: pa.array(x.view(np.int64))
    return pa.RecordBatch.from_arrays(
        [pa.array([digests[i] for i in owner[where]], pa.binary()), pa.array(start), pa.array(start + np.concatenate([end - begin, np.ones(len(one), np.int64)]) + LENGTH - 1),
         pa.concat_arrays([none, long(first[one])]), pa.concat_arrays([none, long(second[one])]), pa.array(np.concatenate([np.zeros(len(begin), bool), ~repeated[one]]))],
        ["digest", "start", "end", "first", "second", "alone"])


def compare_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``compare`` over a bucket ordered by leading word, in chunks that hold whole groups where these aren't too large."""
    rows: list[tuple] = []
    size, edges = 0, set()
    for batch in batches:
        for row in zip(*(batch.column(k).to_pylist() for k in range(4))):
            if not rows and not edges:
                edges.add(row[2])  # the bucket's first leading word
            if size > BUCKET_BYTES and (row[2] != rows[-1][2] or size > 2 * BUCKET_BYTES):
                if row[2] == rows[-1][2]:
                    edges.add(row[2])
                yield _compare_rows(rows, edges)
                edges = {row[2]} if row[2] == rows[-1][2] else {None}
                rows, size = [], 0
            rows.append(row)
            size += len(row[3])
    if rows:
        yield _compare_rows(rows, edges | {rows[-1][2]})


def _compare_rows(rows: list[tuple], edges: set) -> pa.RecordBatch:
    digests, at, leads, pieces = zip(*rows)
    return compare(digests, np.array(at), np.array(leads), pieces, edges - {None})


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(digest, spans) from (digest, text): the parts of each text that repeated strings cover, in any order.

    A text that occurs as a whole more than once may be missing or incomplete.
    """
    leads = texts.mapInArrow(lead_places, "lead long").groupBy("lead").count().where("count > 1")
    pieces = texts.mapInArrow(candidate_pieces(keyfilter.build(leads, "lead", FILTER_BITS)), PIECES)
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = pieces.repartitionByRange(parts, "lead", "digest", "at").sortWithinPartitions("lead")
    found = checkpoint(buckets.mapInArrow(compare_bucket, FOUND))
    edges = found.where("first is not null")
    across = edges.groupBy("first", "second").count().where("count > 1").drop("count")
    more = edges.where("alone").join(across, ["first", "second"])
    spans = found.where("first is null").select("digest", "start", "end").union(more.select("digest", "start", "end"))
    return spans.groupBy("digest").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def remove_repeated(documents: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the remaining bytes) for every whole text.

    Each byte goes that lies in a 200-byte string which also starts anywhere else, in the
    same text or another one; so no copy of such a string stays.  Null texts are empty.
    Columns of these names are replaced; all rows stay.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    digest = F.unhex(F.md5(content))
    long = documents.where(F.octet_length(content) >= LENGTH).select(digest.alias("digest"), content.alias("text"))
    copies = long.groupBy("digest").count().select(F.col("digest").alias("copied"), (F.col("count") > 1).alias("whole"))
    known = copies.join(repeated_spans(long), F.col("copied") == F.col("digest"), "left").where("whole or spans is not null").select(
        F.col("copied").alias("_digest"), F.when(F.col("whole"), F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit(1 << 40).alias("end")))).otherwise(F.col("spans")).alias("_spans"))

    @F.arrow_udf("struct<removed: bigint, spans: bigint, kept: binary>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for value, found in zip(texts, spans):
            data, found = value.as_py().encode(), sorted((s["start"], s["end"]) for s in found.as_py() or ())
            kept, end, runs = [], 0, 0
            for start, stop in found:
                if start > end or not runs:
                    kept.append(data[end:start])
                    runs += 1
                end = max(end, min(stop, len(data)))
            kept = b"".join([*kept, data[end:]])
            out.append((len(data) - len(kept), runs, kept))
        return pa.StructArray.from_arrays([pa.array([r[0] for r in out], pa.int64()), pa.array([r[1] for r in out], pa.int64()), pa.array([r[2] for r in out], pa.binary())], ["removed", "spans", "kept"])

    names = ("n_bytes", "n_removed", "n_spans", "kept")
    columns = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in names]
    joined = documents.withColumns({"_content": content, "_key": digest}).join(checkpoint(known), F.col("_key") == F.col("_digest"), "left")
    return joined.select(*columns, F.octet_length("_content").cast("bigint").alias("n_bytes"), cut("_content", "_spans").alias("_cut")).select(
        *columns, "n_bytes", F.col("_cut.removed").alias("n_removed"), F.col("_cut.spans").alias("n_spans"), F.col("_cut.kept").alias("kept"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated strings leaves of every document."""
    return remove_repeated(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
