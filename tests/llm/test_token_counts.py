import random

from daybatch.llm.token_counts import END, WORDS, PieceCounter, read_vocabulary, token_counts
from rows import empty_documents, odd_documents, words


def greedy(symbols, vocabulary):
    """Longest match by trying every length."""
    at = count = 0
    while at < len(symbols):
        size = next((n for n in range(len(symbols) - at, 0, -1) if symbols[at : at + n] in vocabulary), 0)
        if not size:
            return 1
        at, count = at + size, count + 1
    return count


def test_counts_equal_plain_greedy_matching():
    rng = random.Random(1)
    for _ in range(3000):
        pieces = {tuple(rng.choice(b"ab") for _ in range(rng.randint(0, 3))) + rng.choice([(), (END,)]) for _ in range(6)} - {()}
        word = bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 8)))
        assert PieceCounter(list(pieces)).count(word) == greedy((*word, END), pieces)


def test_whole_texts(spark):
    vocabulary = set(read_vocabulary())
    docs = odd_documents(spark, ["It's 42 tokens, isn't it? Ünïcode — 漢字", " ".join(words(50, 1))])
    got = token_counts(docs).collect()
    assert len(got) == docs.count()
    texts = {r["doc_id"]: r["text"] for r in docs.collect() if len(r["text"] or "") < 10_000}
    for row in got:
        if row["doc_id"] in texts:
            found = WORDS.findall((texts[row["doc_id"]] or "").lower())
            assert row["n_tokens"] == sum(greedy((*w.encode(), END), vocabulary) for w in found)
    assert token_counts(empty_documents(spark)).collect() == []
