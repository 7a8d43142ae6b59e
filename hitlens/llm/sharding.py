"""Reproducible global shuffle into shards of equal row counts.

Rows get global numbers in the order of their own values, so neither the input's
files nor the cluster decide them.  A Feistel network permutes the numbers; a number
that lands outside the table goes through it again until it lies inside (cycle
walking).  The permuted position gives shard and slot by a division, and the
inverse permutation tells which row any slot holds, without a lookup table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.llm.texts import mix
from hitlens.session import checkpoint

ROUNDS = 6
SHARDS = 8
SEED = 17
INDEX_BITS = 33  # of monotonically_increasing_id, below the partition's number


class Permutation:
    """A seeded one-to-one mapping of the numbers 0 to size - 1."""

    def __init__(self, size: int, seed: int = SEED):
        self.size = size
        self.half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
        self.mask = np.uint64((1 << int(self.half)) - 1)
        self.keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + (np.uint64(seed) << np.uint64(16)))

    def _forward(self, x: np.ndarray) -> np.ndarray:
        left, right = x >> self.half, x & self.mask
        for key in self.keys:
            left, right = right, left ^ (mix(right + key) & self.mask)
        return left << self.half | right

    def _backward(self, x: np.ndarray) -> np.ndarray:
        left, right = x >> self.half, x & self.mask
        for key in self.keys[::-1]:
            left, right = right ^ (mix(left + key) & self.mask), left
        return left << self.half | right

    def _walk(self, numbers: np.ndarray, step) -> np.ndarray:
        out = step(np.asarray(numbers).astype(np.uint64))
        while len(outside := np.flatnonzero(out >= self.size)):
            out[outside] = step(out[outside])
        return out.astype(np.int64)

    def positions(self, rows: np.ndarray) -> np.ndarray:
        """The shuffled positions of row numbers."""
        return self._walk(rows, self._forward)

    def rows(self, positions: np.ndarray) -> np.ndarray:
        """The row numbers at shuffled positions."""
        return self._walk(positions, self._backward)


def number_rows(rows: DataFrame, order: list[str], into: str) -> tuple[DataFrame, int]:
    """Adds global row numbers from 0 in the order of the given columns; returns the row count too.

    The range partitioning also goes by a running number, so that rows with equal
    values spread over several tasks.  Such rows are interchangeable.
    """
    spread = rows.withColumn(into, F.monotonically_increasing_id())
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = spread.repartitionByRange(parts, *order, into).sortWithinPartitions(*order, into)
    ordered = checkpoint(ordered.withColumn(into, F.monotonically_increasing_id()))
    # one row for each partition, so the list stays small
    counts = dict(ordered.groupBy(F.shiftright(into, INDEX_BITS)).count().collect())
    before = np.zeros(max(counts, default=0) + 2, np.int64)
    for part, count in counts.items():
        before[part + 1] = count
    before = before.cumsum()

    @F.arrow_udf("bigint")
    def numbers(ids: pa.Array) -> pa.Array:
        ids = ids.to_numpy(zero_copy_only=False)
        return pa.array(before[ids >> INDEX_BITS] + (ids & (1 << INDEX_BITS) - 1))

    return ordered.withColumn(into, numbers(into)), int(before[-1])


def assign_shards(rows: DataFrame, order: list[str], shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Adds ``shard`` (0 to shards - 1) and ``slot`` (from 0 without gaps) to every row.

    Shards' row counts differ by one at most.  Equal rows, seed and shard count give
    equal results.  Nulls order first; columns named shard or slot are replaced.
    """
    kept = rows.drop("shard", "slot")
    numbered, count = number_rows(kept, order, "row number")
    permutation = Permutation(max(count, 1), seed)

    @F.arrow_udf("bigint")
    def positions(numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.positions(numbers.to_numpy(zero_copy_only=False)))

    placed = numbered.withColumn("row number", positions("row number"))
    return placed.select(
        *(F.col(f"`{c}`") for c in kept.columns),
        F.pmod("row number", F.lit(shards)).cast("int").alias("shard"),
        F.expr(f"`row number` div {shards}").alias("slot"),
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Writes rows with ``shard`` and ``slot`` as one folder for each shard, in the order of the slots."""
    assigned.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str, shards: int = SHARDS) -> DataFrame:
    """Deals all documents into shards; the law that holds is equal row counts."""
    text = F.coalesce("text", F.lit(""))
    rows = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(rows, ["doc_id", "size", "text_crc32"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
