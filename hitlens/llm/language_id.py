"""Language identification by the nearest centroid.

A text becomes a vector of hashed byte trigrams of its lower-cased letters, weighted
by term frequency and inverse document frequency and scaled to length one.  Each
language has several centroids, found by clustering its training vectors, since one
language holds different kinds of text.  The most similar centroid (by cosine) names
the language.

A short text cannot be as similar to a centroid as a long one.  So for rejection the
similarity is divided by the greatest one that any text of as many trigrams could have.
A text is rejected if that is less than for nearly all training texts, or starts of
training texts, of its language and about its size.

Training uses a bounded sample of labelled rows, prediction reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.llm.texts import text_slices
from hitlens.operators.sizing import broadcast_if_small
from hitlens.session import checkpoint

DIMENSIONS = 4096
CENTROIDS = 4  # for each language
TRAINING_ROWS = 4000  # about, over all languages
LEAST_ROWS = 20  # about, for each language that has them
OUTLIERS = 0.001  # share of training texts that may be farther from their centroids than the limit
STRAY = 0.02  # share of a language's training texts that is too small for a centroid
START_CHARS = (20, 60, 200)  # starts of training texts that show how similar short texts are
MOST_LEAST = 0.5  # no limit is higher, however much the training texts are alike
SIZES = DIMENSIONS.bit_length()
UNKNOWN = "und"

_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[:128] = [b if chr(b).isalpha() else 32 for b in range(128)]
_BLANKS = 32 | 32 << 8 | 32 << 16


def trigram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Rows of hashed trigram counts of whole texts, for a few hundred texts at a time."""
    lowered = pc.utf8_lower(texts.cast(pa.large_string()))
    for start in range(0, len(lowered), 256):
        for first, end, data, starts in text_slices(lowered.slice(start, 256)):
            codes = _LETTERS[data]
            grams = codes[:-2] | codes[1:-1] << np.uint32(8) | codes[2:] << np.uint32(16)
            counts = np.zeros((end - first) * DIMENSIONS)
            if len(data) > 2:
                row = np.repeat(np.arange(end - first), np.diff(starts))
                inside = (row[:-2] == row[2:]) & (grams != _BLANKS)
                bins = (grams * np.uint32(0x9E3779B1)) >> np.uint32(20)
                counts = np.bincount(row[:-2][inside] * DIMENSIONS + bins[inside], minlength=len(counts))
            yield counts.reshape(-1, DIMENSIONS).astype(np.float32)


@dataclass
class LanguageModel:
    """Term weights, centroids of length one with their languages, and each centroid's least closeness by size class."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    least: np.ndarray

    def __post_init__(self):
        self.reach = reach(self.centroids) if len(self.centroids) else self.centroids

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return unit(np.log1p(counts) * self.weights)

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's most similar centroid, the cosine (0 for texts without letters), and whether it is too far."""
        if not len(self.languages):
            return np.zeros(len(texts), np.int64), np.zeros(len(texts)), np.zeros(len(texts), bool)
        at, score, far = [np.empty(0, np.int64)], [np.empty(0)], [np.empty(0, bool)]
        for counts in trigram_counts(texts):
            nearest, cosine, close, size = closeness(self.vectors(counts), self.centroids, self.reach)
            at.append(nearest)
            score.append(np.clip(cosine, 0, 1).astype(np.float64))
            far.append(close < self.least[nearest, size])
        return np.concatenate(at), np.concatenate(score), np.concatenate(far)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def reach(centroids: np.ndarray) -> np.ndarray:
    """The greatest cosine with each centroid that a vector of 1, 2, ... entries can have."""
    return np.sqrt(np.cumsum(-np.sort(-(centroids**2), axis=1), axis=1))


def closeness(vectors: np.ndarray, centroids: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's most similar centroid, the cosine, its share of the greatest possible one, and the size class."""
    cosine = vectors @ centroids.T
    nearest, cosine = cosine.argmax(1), cosine.max(1)
    entries = np.maximum(np.count_nonzero(vectors, axis=1), 1)
    return nearest, cosine, cosine / most[nearest, entries - 1], np.log2(entries).astype(np.int64)


def least_closeness(close: np.ndarray, size: np.ndarray) -> np.ndarray:
    """For each size class, what nearly all of the training texts reach; classes without any take the next smaller one's."""
    least = np.zeros(SIZES)
    for k in range(SIZES):
        own = close[size == k]
        least[k] = min(np.quantile(own, OUTLIERS), MOST_LEAST) if len(own) else least[max(k - 1, 0)]
    return least


def cluster(vectors: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """At most ``count`` centroids of length one, each the mean direction of the vectors nearest to it.

    A few stray vectors, as of texts in two languages, get no centroid of their own.
    """
    centroids = unit(vectors.mean(0, keepdims=True))
    while len(centroids) < min(count, len(vectors)):  # start from vectors far from those chosen, but not from stray ones
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(1).argsort(kind="stable")[len(vectors) // 20]]])
    for _ in range(rounds):
        own = (vectors @ centroids.T).argmax(1)
        centroids = unit(np.vstack([vectors[own == k].mean(0) for k, size in enumerate(np.bincount(own)) if size > len(vectors) * STRAY]))
    return centroids


def fit(labelled: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learns from ``text`` and ``lang`` of labelled rows; null labels and null texts teach nothing.

    About ``rows`` different texts are used, equally many of each language where it has them.
    They are drawn by a hash of the text, so equal inputs give equal models.  Where no
    labelled text has a letter, the model knows no language.
    """
    known = labelled.where("lang is not null and text is not null").select("lang", "text")
    sizes = checkpoint(known.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts")))
    languages = sizes.count()
    share = F.lit(float(max(rows / max(languages, 1), LEAST_ROWS))) / F.col("texts")
    drawn = known.join(broadcast_if_small(sizes), "lang").where(F.xxhash64("text") / F.lit(2.0**64) + 0.5 < share)
    sample = drawn.select("lang", "text").distinct()

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chars in (None, *START_CHARS):
                texts = batch.column(1) if chars is None else pc.utf8_slice_codeunits(batch.column(1), 0, chars)
                entries = [packed(row) for counts in trigram_counts(texts) for row in counts]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([chars is None] * len(entries)), pa.array(entries, pa.binary())], ["lang", "whole", "entries"])

    texts: dict[tuple[str, bool], list[bytes]] = {}
    for lang, whole, entries in sorted(sample.mapInArrow(features, "lang string, whole boolean, entries binary").collect()):
        texts.setdefault((lang, whole), []).append(bytes(entries))
    return learn(texts)


def packed(counts: np.ndarray) -> bytes:
    """The places and values of the counts that are not 0."""
    at = np.flatnonzero(counts)
    return np.column_stack([at, np.minimum(counts[at], 65535)]).astype(np.uint16).tobytes()


def unpacked(rows: list[bytes]) -> np.ndarray:
    counts = np.zeros((len(rows), DIMENSIONS), np.float32)
    for row, entries in zip(counts, rows):
        at, values = np.frombuffer(entries, np.uint16).reshape(-1, 2).T
        row[at] = values
    return counts


def learn(texts: dict[tuple[str, bool], list[bytes]]) -> LanguageModel:
    """The model of packed trigram counts by language and whether they are of whole texts; starts of texts only set limits."""
    complete = [row for (_, whole), rows in texts.items() if whole for row in rows]
    holding = np.bincount(np.frombuffer(b"".join(complete), np.uint16)[::2], minlength=DIMENSIONS)
    weights = (np.log((1 + len(complete)) / (1 + holding)) + 1).astype(np.float32)

    def lettered(rows: list[bytes]) -> np.ndarray:
        return unit(np.log1p(unpacked([row for row in rows if row])) * weights)

    centroids, languages, least = [], [], []
    for lang in sorted({lang for lang, _ in texts}):
        own = lettered(texts[lang, True])
        if len(own):
            found = cluster(own, CENTROIDS)
            most, starts = reach(found), texts[lang, False]
            parts = [closeness(own, found, most)] + [closeness(lettered(starts[k : k + 1000]), found, most) for k in range(0, len(starts), 1000)]
            close, size = (np.concatenate([part[k] for part in parts]) for k in (2, 3))
            centroids.append(found)
            languages += [lang] * len(found)
            least += [least_closeness(close, size)] * len(found)
    return LanguageModel(weights, np.vstack([np.empty((0, DIMENSIONS), np.float32), *centroids]), np.array(languages, object), np.array(least))


def identify(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` for every whole text.

    A null text, or one without a letter, is ``und`` with score 0 and rejected.  To a model
    that knows no language every text is ``und`` with score 0, but none with letters is rejected.
    Columns of these names are replaced; all rows stay.
    """

    @F.arrow_udf("struct<lang: string, score: double, rejected: boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        at, score, far = model.nearest(texts)
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        langs = np.where(lettered, model.languages[at], UNKNOWN) if len(model.languages) else np.full(len(texts), UNKNOWN, object)
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(np.where(lettered, score, 0.0)), pa.array(~lettered | far)],
            ["lang", "score", "rejected"])

    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in ("lang_pred", "score", "rejected")]
    return documents.select(*kept, predict(F.col(text).cast("string")).alias("found")).select(
        *kept, F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.rejected").alias("rejected"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from those that are not held out."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    model = fit(documents.where(~held_out()))
    return identify(documents.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
