import random

from tokenizers import Tokenizer, models, pre_tokenizers

from hitlens.llm.token_counts import PieceAutomaton, count_tokens, document_token_counts


def greedy(word, pieces):
    count = 0
    while word:
        size = next((n for n in range(len(word), 0, -1) if word[:n] in pieces), 0)
        if not size:
            return 1
        word, count = word[size:], count + 1
    return count


def test_counts_equal_greedy_matching():
    rng = random.Random(5)
    for _ in range(60):
        pieces = {bytes(rng.choice(b"abc") for _ in range(rng.randint(1, 6))) for _ in range(rng.randint(1, 25))}
        pieces |= {b" " + piece for piece in rng.sample(sorted(pieces), len(pieces) // 2)} | {b" "}
        automaton = PieceAutomaton(pieces)
        for _ in range(80):
            word = b" " + bytes(rng.choice(b"abc") for _ in range(rng.randint(0, 15)))
            assert automaton.count(word) == greedy(word, pieces), (word, pieces)


def test_counts_equal_the_word_piece_model():
    starts, inner = ["un", "unaff", "a", "the", "u"], ["aff", "able", "a", "b", "f", "ble", "n", "h", "e"]
    peer = Tokenizer(models.WordPiece({t: i for i, t in enumerate(["[UNK]", *starts, *("##" + t for t in inner)])}, unk_token="[UNK]"))
    peer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    automaton = PieceAutomaton([b" " + t.encode() for t in starts] + [t.encode() for t in inner])
    for text in ["unaffable", "the unaffb", "a aaaa xyz", "then he unable"]:
        assert sum(automaton.count(b" " + w.encode()) for w in text.split()) == len(peer.encode(text).ids)


def test_odd_rows_and_clashing_columns(spark):
    rows = [(1, None, 7), (2, " \n", 7), (3, "ab ab", 7), (3, "ab ab", 7), (None, "b" * 9000, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_words long")
    counted = count_tokens(documents, PieceAutomaton([b" ", b"a", b"b", b" ab", b"bbb"]))
    assert sorted((r.n_tokens, r.n_words) for r in counted.collect()) == [(0, 0), (0, 0), (2, 2), (2, 2), (3001, 1)]
    assert counted.limit(0).collect() == []


def test_whole_table(spark, sf_tiny):
    found = document_token_counts(spark, sf_tiny).toPandas()
    assert found.doc_id.is_unique and (found.n_tokens >= found.n_words).all() and found.n_words.sum() > 0
