"""Training texts for filling in the middle: the middle of a text is moved to its end.

Two cuts fall between units of the text (words of letters, or single other characters).
Sentinels are inserted at the cuts and the blocks change places inside one buffer: a
rotation, which is three reversals.  A rotation back and removal of the sentinels restore
the text exactly.

With P, M and S for prefix, middle and suffix, each after its sentinel, ``psm`` texts read
P S M and ``spm`` texts S P M.  The others stay ``plain``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = SENTINELS = (b"<P>", b"<S>", b"<M>")
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20  # of the texts that are cut
REVERSED_AT_ONCE = 1 << 16
RESULT = "struct<units: bigint, form: string, prefix_chars: bigint, middle_chars: bigint, text: string>"

_BYTES = np.arange(256)
_LETTER = (_BYTES | 32 >= ord("a")) & (_BYTES | 32 <= ord("z")) & (_BYTES < 128)
_FOLLOWS = _BYTES >> 6 == 2  # the second and later bytes of a character


def unit_starts(data: np.ndarray) -> np.ndarray:
    """Where each unit of UTF-8 bytes begins: a run of the letters A to Z, or any other single character."""
    letter = _LETTER[data]
    starts = ~_FOLLOWS[data]
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(starts)


def _reverse(buffer: np.ndarray) -> None:
    """Reverses bytes in place, a bounded number at a time."""
    for low in range(0, len(buffer) // 2, REVERSED_AT_ONCE):
        high = min(low + REVERSED_AT_ONCE, len(buffer) // 2)
        left, right = buffer[low:high], buffer[len(buffer) - high : len(buffer) - low]
        left[:], right[:] = right[::-1].copy(), left[::-1].copy()


def rotate(buffer: bytearray, start: int, middle: int) -> None:
    """Exchanges the blocks from ``start`` to ``middle`` and from there to the end, in place."""
    view = np.frombuffer(buffer, np.uint8)
    _reverse(view[start:middle])
    _reverse(view[middle:])
    _reverse(view[start:])


def arrange(text: bytes, first: int, second: int, form: str) -> bytearray:
    """The text cut at two byte positions, with its blocks in the order of ``form``."""
    buffer = bytearray(text)
    buffer[second:second] = SUFFIX
    buffer[first:first] = MIDDLE
    buffer[:0] = PREFIX
    suffix = len(PREFIX) + second + len(MIDDLE)
    rotate(buffer, 0 if form == "spm" else len(PREFIX) + first, suffix)
    return buffer


def rearrange(output: bytes, form: str) -> bytearray:
    """The text that ``arrange`` was given."""
    buffer = bytearray(output)
    if form == "plain":
        return buffer
    if form == "spm":
        rotate(buffer, 0, buffer.index(PREFIX))
    else:
        rotate(buffer, buffer.index(SUFFIX), buffer.index(MIDDLE))
    # now prefix, middle and suffix follow each other; the last sentinel goes first
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(sentinel)
        del buffer[at : at + len(sentinel)]
    return buffer


def _chars(data: np.ndarray) -> int:
    return len(data) - int(np.count_nonzero(_FOLLOWS[data]))


def move_middle(text: bytes, draws: tuple[int, int, int, int]) -> tuple[int, str, int | None, int | None, bytes]:
    """(units, form, characters of prefix and middle, new text); the draws choose both cuts, whether to cut, and the order."""
    data = np.frombuffer(text, np.uint8)
    starts = unit_starts(data)
    units = len(starts)
    if not units or draws[2] % 100 >= 100 - PLAIN_PERCENT or any(sentinel in text for sentinel in SENTINELS):
        return units, "plain", None, None, text
    first, second = (int(starts[cut]) if cut < units else len(text) for cut in sorted(draw % (units + 1) for draw in draws[:2]))
    form = "spm" if draws[3] % 100 < SUFFIX_FIRST_PERCENT else "psm"
    return units, form, _chars(data[:first]), _chars(data[first:second]), bytes(arrange(text, first, second, form))


def draws(key: Column, seed: int) -> Column:
    """Four numbers below 2**32 that depend on the seed and the row's key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.array(*(F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)))


def fill_in_middle(documents: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1) -> DataFrame:
    """Rearranges every whole text and adds ``units``, ``form``, ``prefix_chars`` and ``middle_chars``.

    Empty texts, texts that hold a sentinel and one text in ten stay as they are; null texts
    become empty ones.  Rows with equal keys and texts are cut alike, and a null key counts
    as an empty one.  The lengths are null for plain texts.  Columns of the added names are replaced.
    """

    @F.arrow_udf(RESULT)
    def moved(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        found = [move_middle(t.as_py(), n.as_py()) for t, n in zip(texts.cast(pa.binary()), numbers)]
        columns = [pa.array([row[k] for row in found], kind) for k, kind in enumerate((pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()))]
        return pa.StructArray.from_arrays([*columns[:4], columns[4].cast(pa.string())], ["units", "form", "prefix_chars", "middle_chars", "text"])

    added = ("units", "form", "prefix_chars", "middle_chars")
    kept = [c for c in documents.columns if c.lower() not in added]
    result = moved(F.coalesce(F.col(text).cast("string"), F.lit("")), draws(F.col(f"`{key}`"), seed))
    return documents.select(*(F.col(f"`{c}`") for c in kept), result.alias("_moved")).select(
        *(F.col("_moved.text").alias(c) if c == text else F.col(f"`{c}`") for c in kept), *(F.col(f"_moved.{c}").alias(c) for c in added))


def restore(arranged: DataFrame, text: str = "text", into: str = "restored") -> DataFrame:
    """Adds the original texts of ``fill_in_middle``, from the new text and ``form`` alone."""

    @F.arrow_udf("string")
    def restored(texts: pa.Array, forms: pa.Array) -> pa.Array:
        found = [bytes(rearrange(t.as_py(), f.as_py())) for t, f in zip(texts.cast(pa.binary()), forms)]
        return pa.array(found, pa.binary()).cast(pa.string())

    return arranged.withColumn(into, restored(text, "form"))


def document_middles(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its middle moved: where it was cut, and digests of the new and of the restored text."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    digest = lambda column: F.sha2(F.col(column).cast("binary"), 256)
    return restore(fill_in_middle(documents)).select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", digest("text").alias("output_sha256"), digest("restored").alias("restored_sha256"))
