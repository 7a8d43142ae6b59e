"""Byte-pair encoding and decoding of whole texts.

A text is cut into words by the tokenizer's split pattern.  Each word is encoded
once per task and remembered; the words not seen before are encoded together.
Their symbols lie in one flat array, and every round merges, in each word, all
places of its lowest-ranked neighbouring pair.  Ranks come from a binary search
over the sorted pair keys.  Decoding joins the tokens' bytes.

The tokenizer is a ``tokenizers`` JSON file of a byte-level BPE model.  The driver
reads it and sends its tables with the tasks, so executors need no file.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKENIZER_FILE = "byte_bpe_50k.json"

#: How byte-level tokenizers cut text: contractions, letters, digits, other signs, white space.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

#: Words remembered in a task; the memory starts anew beyond it.
REMEMBERED_WORDS = 400_000
NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves, others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairModel:
    """Merge table and vocabulary of one tokenizer."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, cut = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or cut["type"] != "ByteLevel" or cut["add_prefix_space"] or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        letters, vocabulary = byte_letters(), model["vocab"]
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.tokens = [b""] * (max([*vocabulary.values(), *special.values()]) + 1)
        for token, number in vocabulary.items():
            self.tokens[number] = bytes(letters[c] for c in token)
        for token, number in special.items():
            self.tokens[number] = token.encode()
        self.special = {token: np.uint32(number).tobytes() for token, number in special.items()}
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocabulary[letter]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        left, right, made = (np.array([vocabulary[t] for t in side], np.int64) for side in (*zip(*pairs), map("".join, pairs)))
        born = np.full(len(self.tokens), -1)
        born[made] = np.arange(len(pairs))
        if len(np.unique(made)) < len(pairs) or (np.maximum(born[left], born[right]) >= np.arange(len(pairs))).any():
            raise ValueError(f"{path} merges a token before it is made")
        keys = left * len(self.tokens) + right
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = keys[order], order, made

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each non-empty word, as little-endian 32-bit integers."""
        out = [b""] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        while len(symbols):
            keys = symbols[:-1] * len(self.tokens) + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            rank = np.full(len(symbols), NO_RANK)
            rank[:-1] = np.where((self.keys[at] == keys) & (owner[:-1] == owner[1:]), self.ranks[at], NO_RANK)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            size = np.diff(first, append=len(owner))
            lowest = np.minimum.reduceat(rank, first)
            done = lowest == NO_RANK
            ids = symbols.astype("<u4")
            for start, length in zip(first[done], size[done]):
                out[owner[start]] = ids[start : start + length].tobytes()
            merge = (rank == np.repeat(lowest, size)) & (rank < NO_RANK)
            at = np.flatnonzero(merge)
            # of overlapping places (a a a), every second one merges, from the left
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            place = np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))
            at = at[place % 2 == 0]
            symbols[at] = self.made[rank[at]]
            keep = ~np.repeat(done, size)
            keep[at + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return out

    def encoder(self):
        """A function from a list of texts to their token ids; it remembers the words it has met."""
        known: dict[str, bytes] = {}
        find = regex.compile(WORD_PATTERN).findall
        split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else lambda text: [text]

        def encode(texts: list[str]) -> list[bytes]:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
                known.update(self.special)
            cut = []
            for text in texts:
                words: list[str] = []
                for part in split(text):
                    words += [part] if part in self.special else find(part)
                cut.append(words)
            new = list(set().union(*cut).difference(known))
            known.update(zip(new, self.encode_words([word.encode() for word in new])))
            return [b"".join(map(known.__getitem__, words)) for words in cut]

        known.update(self.special)
        return encode

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _encoded(batches: Iterator[pa.Array], model: BytePairModel) -> Iterator[pa.Array]:
    encode_texts = model.encoder()
    for batch in batches:
        out: list[bytes] = []
        for start in range(0, len(batch), 256):
            out += encode_texts([t or "" for t in batch.slice(start, 256).to_pylist()])
        yield pa.array(out, pa.binary())


def _decoded(batch: pa.Array, model: BytePairModel) -> pa.Array:
    return pa.array([model.decode(ids.as_py() or b"") for ids in batch], pa.string())


def _count(ids: str) -> Column:
    return F.expr(f"cast(octet_length({ids}) div 4 as bigint)")


def encode(documents: DataFrame, model: BytePairModel, text: str = "text") -> DataFrame:
    """Adds ``n_tokens`` and ``token_ids`` (little-endian 32-bit integers) of every whole text.

    Null and empty texts have no tokens.  Columns of these names are replaced; all
    rows stay, repeated ones too.
    """

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _encoded(batches, model)

    return documents.withColumn("token_ids", ids(F.col(text).cast("string"))).withColumn("n_tokens", _count("token_ids"))


def decode(encoded: DataFrame, model: BytePairModel, into: str = "decoded") -> DataFrame:
    """Adds the text of ``token_ids`` as column ``into``; null ids give an empty text."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _decoded(batch, model)

    return encoded.withColumn(into, texts("token_ids"))


def encode_and_decode(documents: DataFrame, model: BytePairModel, text: str = "text", into: str = "decoded") -> DataFrame:
    """What ``decode`` gives for the result of ``encode``, in one pass.

    Each task then needs one Python process instead of two, which would both keep their memory for later tasks.
    """

    @F.arrow_udf("struct<ids: binary, text: string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encoded(batches, model):
            yield pa.StructArray.from_arrays([ids, _decoded(ids, model)], ["ids", "text"])

    return documents.withColumn(into, both(F.col(text).cast("string"))).withColumns(
        {"token_ids": F.col(f"{into}.ids"), "n_tokens": _count(f"{into}.ids"), into: F.col(f"{into}.text")})


def token_digests(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Encodes and decodes every document; returns the token count and digests of ids and decoded text."""
    model = BytePairModel(tokenizer or default_tokenizer())
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return decode(encode(documents, model), model).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
