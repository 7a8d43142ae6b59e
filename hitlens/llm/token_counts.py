"""Word-piece counts of whole texts in time linear in their length.

Each word (a run of characters other than white space, led by one space) is cut
greedily into the longest pieces of a vocabulary, from left to right.  The pieces
are only counted.  An automaton over the vocabulary's trie does that in one pass:
where a word leaves the trie, the node's failure link gives the node for what is
left after the pieces that are now certain, and the link's number says how many
those are.  Words met before in a task are looked up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.llm.byte_pairs import BytePairModel, default_tokenizer

#: Words remembered in a task; the memory starts anew beyond it.
REMEMBERED_WORDS = 1_000_000
NOWHERE = -1


class PieceAutomaton:
    """Counts the greedy longest pieces of words.

    ``pieces`` are byte strings; those that begin a word start with a space.  A word
    that the pieces cannot make up counts as one unknown piece.
    """

    def __init__(self, pieces: Iterable[bytes]):
        self.next: dict[int, int] = {}
        ends, parent, size = set(), [(NOWHERE, 0)], 1
        for piece in pieces:
            node = 0
            for byte in piece:
                node, before = self.next.get(node << 8 | byte, NOWHERE), node
                if node == NOWHERE:
                    node = self.next[before << 8 | byte] = size
                    parent.append((before, byte))
                    size += 1
            if node:
                ends.add(node)
        self.link, self.popped = [NOWHERE] * size, [0] * size
        level = [key for key in self.next if key >> 8 == 0]
        children: dict[int, list[int]] = {}
        for key in self.next:
            children.setdefault(key >> 8, []).append(key)
        while level:
            for key in level:
                node, byte = self.next[key], key & 255
                if node in ends:
                    self.link[node], self.popped[node] = 0, 1
                    continue
                back, popped = self.link[key >> 8], self.popped[key >> 8]
                while back != NOWHERE and back << 8 | byte not in self.next:
                    popped += self.popped[back]
                    back = self.link[back]
                if back != NOWHERE:
                    self.link[node], self.popped[node] = self.next[back << 8 | byte], popped
            level = [key for parent_key in level for key in children.get(self.next[parent_key], ())]

    def count(self, word: bytes) -> int:
        """The number of pieces of one word."""
        step, link, popped, node, pieces = self.next, self.link, self.popped, 0, 0
        for byte in word:
            while (to := step.get(node << 8 | byte, NOWHERE)) == NOWHERE:
                pieces += popped[node]
                node = link[node]
                if node == NOWHERE:
                    return 1
            node = to
        while node:
            pieces += popped[node]
            node = link[node]
            if node == NOWHERE:
                return 1
        return pieces


def count_tokens(documents: DataFrame, automaton: PieceAutomaton, text: str = "text") -> DataFrame:
    """Adds ``n_tokens`` (pieces) and ``n_words`` of every whole text.

    Null, empty and blank texts have none of either.  Columns of these names are
    replaced; all rows stay, repeated ones too.
    """

    @F.arrow_udf("struct<tokens: bigint, words: bigint>")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, int] = {}
        for batch in batches:
            tokens, lengths = [], []
            for value in batch:
                words = (value.as_py() or "").split()
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                for word in set(words).difference(known):
                    known[word] = automaton.count(b" " + word.encode())
                tokens.append(sum(map(known.__getitem__, words)))
                lengths.append(len(words))
            yield pa.StructArray.from_arrays([pa.array(tokens, pa.int64()), pa.array(lengths, pa.int64())], ["tokens", "words"])

    kept = [c for c in documents.columns if c.lower() not in ("n_tokens", "n_words")]
    return documents.select(*(F.col(f"`{c}`") for c in kept), counts(F.col(text).cast("string")).alias("n")).select(
        *(F.col(f"`{c}`") for c in kept), F.col("n.tokens").alias("n_tokens"), F.col("n.words").alias("n_words"))


def document_token_counts(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Word-piece and word counts of every document, with the pieces of a byte-level vocabulary."""
    model = BytePairModel(tokenizer or default_tokenizer())
    special = {token.encode() for token in model.special}
    automaton = PieceAutomaton(piece for piece in model.tokens if piece not in special)
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), automaton)[["doc_id", "n_tokens", "n_words"]]
