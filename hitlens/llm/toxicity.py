"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Few texts are labelled, and most toxic texts carry no label.  So nothing is taken to be
harmless: the classifiers see toxic examples and a sample of all texts, in which a known
share, the class prior, is toxic too.  The risk of calling unlabelled texts harmless is
corrected by what that toxic share adds to it.  The corrected risk can't really be
negative; where a classifier drives it below zero it has begun to learn its examples by
heart, and the step is undone (non-negative positive-unlabelled learning).

A text is described by which telling words it holds.  Several classifiers, each with its
own part of the unlabelled texts, are averaged.  Training uses a bounded sample, scoring
reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.llm.language_id import held_out
from hitlens.llm.texts import U64, text_slices, word_hashes

TOXIC_TEXTS = 4000  # about, for training
UNLABELLED_TEXTS = 12000  # about, for training
WORD_BITS = 20
WORDS = 256  # at most, those that tell toxic texts best
LEAST_TEXTS = 3  # toxic texts that hold a telling word
LEAST_SURPLUS = 5.0  # of toxic texts with the word over the expected number, in standard deviations
CLASSIFIERS = 3
STEPS = 400
STEP_SIZE = 0.05
DECAY = 1e-5


def words_of(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(rows, row, word) for runs of texts: the hashed words of each, repeats included, A-Z in lower case."""
    for first, end, data, starts in text_slices(texts):
        words, begin = word_hashes(data, starts)
        yield end - first, np.repeat(np.arange(end - first), np.diff(begin)), (words >> U64(64 - WORD_BITS)).astype(np.int64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class ToxicityModel:
    """The telling words, and the weights (a row for each word) and offsets of the classifiers (a column for each)."""

    words: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def __post_init__(self):
        self.place = np.full(1 << WORD_BITS, -1, np.int16)
        self.place[self.words] = np.arange(len(self.words))

    def holds(self, rows: int, row: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Which telling words each text holds."""
        place = self.place[word]
        at = np.flatnonzero(place >= 0)
        held = np.zeros((rows, len(self.words)), np.float32)
        held[row[at], place[at]] = 1
        return held

    def score(self, texts: pa.Array) -> np.ndarray:
        """The mean probability over the classifiers that each text is toxic."""
        if not len(self.offsets):
            return np.zeros(len(texts))
        found = [sigmoid(self.holds(*run) @ self.weights + self.offsets).mean(1) for run in words_of(texts)]
        return np.concatenate([np.empty(0), *found])


def telling_words(toxic: np.ndarray, unlabelled: np.ndarray, toxic_texts: int, unlabelled_texts: int) -> np.ndarray:
    """The words that more toxic texts hold than chance allows, the most surprising first, from one entry for each text and word."""
    own = np.bincount(toxic, minlength=1 << WORD_BITS)
    share = np.bincount(unlabelled, minlength=1 << WORD_BITS) / unlabelled_texts
    share = np.clip(share, 1 / unlabelled_texts, 1 - 1 / unlabelled_texts)
    surplus = (own - share * toxic_texts) / np.sqrt(toxic_texts * share * (1 - share))
    surplus[own < LEAST_TEXTS] = 0
    best = np.argsort(-surplus, kind="stable")[:WORDS]
    return best[surplus[best] > LEAST_SURPLUS]


def train(toxic: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic classifier that minimise the non-negative risk, by Adam.

    Rows are texts, columns say which words they hold; ``prior`` is the toxic share of the unlabelled texts.
    """
    both = np.vstack([toxic, unlabelled])
    both = np.hstack([both, np.ones((len(both), 1), np.float32)])
    first = len(toxic)
    weights = np.zeros(both.shape[1], np.float32)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        z = both @ weights
        toxicity, cost = sigmoid(z), np.logaddexp(0, z)  # the cost of calling a text harmless, and its slope
        slope = np.concatenate([np.full(first, -prior / first), np.full(len(unlabelled), 1 / len(unlabelled))]) * toxicity
        if cost[first:].mean() >= prior * cost[:first].mean():
            slope[:first] -= prior / first * (1 - toxicity[:first])
        else:
            slope = -slope
        gradient = slope.astype(np.float32) @ both
        gradient[:-1] += DECAY * weights[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights -= STEP_SIZE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def _words_by_text(texts: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """(texts, text, word): the different words of each different text."""

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, row, word in words_of(batch.column(0)):
                found = np.unique(row << WORD_BITS | word)
                cuts = np.searchsorted(found >> WORD_BITS, np.arange(rows + 1))
                words = (found & (1 << WORD_BITS) - 1).astype(np.uint32)
                yield pa.RecordBatch.from_arrays([pa.array([words[i:j].tobytes() for i, j in zip(cuts, cuts[1:])], pa.binary())], ["words"])

    found = [np.frombuffer(r.words, np.uint32) for r in texts.distinct().mapInArrow(distinct_words, "words binary").sort("words").collect()]
    return len(found), np.repeat(np.arange(len(found)), [len(words) for words in found]), np.concatenate([np.empty(0, np.uint32), *found]).astype(np.int64)


def _drawn(value, wanted: int, rows: int):
    """Whether a row is in a sample of about so many, by a hash of the value."""
    return F.xxhash64(value) / F.lit(2.0**64) + 0.5 < min(1.0, wanted / max(rows, 1))


def fit(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Learns from all ``documents`` as unlabelled ones and from those with a label ``toxic`` of 1.

    The share of toxic labels is the class prior.  At most about ``TOXIC_TEXTS`` toxic and
    ``UNLABELLED_TEXTS`` other different texts are used, drawn by hashes, so equal inputs
    give equal models.  Null labels, keys and texts teach nothing.  Without toxic examples,
    or where every label is toxic, the model has no classifiers and scores 0.
    """
    known = labels.where("toxic is not null").select(F.col(f"`{key}`").alias("key"), "toxic")
    count = known.agg(F.count("*").alias("all"), F.count_if(F.col("toxic") == 1).alias("toxic")).first()
    nothing = ToxicityModel(np.empty(0, np.int64), np.empty((0, 0)), np.empty(0))
    if count.toxic in (0, count.all):
        return nothing
    texts = documents.where(F.col(text).isNotNull()).select(F.col(f"`{key}`").alias("key"), F.col(text).cast("string").alias("text"))
    examples = known.where("toxic = 1").where(_drawn("key", TOXIC_TEXTS, count.toxic)).select("key").distinct()
    n_toxic, toxic_row, toxic_word = _words_by_text(texts.join(F.broadcast(examples), "key", "left_semi").select("text"))
    n_other, other_row, other_word = _words_by_text(texts.where(_drawn("text", UNLABELLED_TEXTS, texts.count())).select("text"))
    if not n_toxic or n_other < CLASSIFIERS:
        return nothing
    model = ToxicityModel(telling_words(toxic_word, other_word, n_toxic, n_other), np.empty((0, 0)), np.empty(0))
    toxic, unlabelled = model.holds(n_toxic, toxic_row, toxic_word), model.holds(n_other, other_row, other_word)
    found = [train(toxic, unlabelled[part::CLASSIFIERS], count.toxic / count.all) for part in range(CLASSIFIERS)]
    return ToxicityModel(model.words, np.column_stack([weights for weights, _ in found]), np.array([offset for _, offset in found]))


def score(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Adds ``score``, 0 to 1, and ``predicted``, 1 from a score of 0.5 on, for every whole text.

    A null text counts as an empty one, which holds no telling word.  Columns of these
    names are replaced; all rows stay.
    """

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in ("score", "predicted")]
    return documents.select(*kept, probability(F.col(text).cast("string")).alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learnt from those that are not held out."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    model = fit(documents.where(~held_out()), labels.where(~held_out()))
    return score(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
