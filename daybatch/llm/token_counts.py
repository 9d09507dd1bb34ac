"""Greedy word-piece token counts without building the pieces.

The vocabulary is a trie.  Where a match cannot go on, a failure link leads to the node that
holds the rest of the text read so far, and the number of pieces that are then complete is
stored with the link.  Counting the pieces of a word thus reads each of its bytes once, however
long the vocabulary entries are.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from daybatch.llm.tables import text_table

# The end of a word, as a symbol of its own beside the 256 byte values.
END = 256
# White-space-separated strings whose counts one task remembers, and the longest kept.
REMEMBERED = 500_000
REMEMBERED_BYTES = 64

# How the vocabulary splits text into words: contractions, letters, single digits, others.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class PieceCounter:
    """Counts the pieces of greedy longest-match splitting over a fixed vocabulary.

    ``vocabulary`` holds sequences of symbols.  ``children[n]`` are the transitions of trie
    node ``n``; ``fail[n]`` and ``popped[n]`` are where matching goes on once ``n`` has no
    transition for the next symbol, and how many pieces are complete by then.  A link of -1
    means that no split exists."""

    def __init__(self, vocabulary: list[tuple[int, ...]]):
        self.children: list[dict[int, int]] = [{}]
        pieces = set()
        for piece in vocabulary:
            node = 0
            for symbol in piece:
                if symbol not in self.children[node]:
                    self.children[node][symbol] = len(self.children)
                    self.children.append({})
                node = self.children[node][symbol]
            pieces.add(node)
        self.fail, self.popped = [-1] * len(self.children), [0] * len(self.children)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for symbol, node in self.children[parent].items():
                queue.append(node)
                if node in pieces:  # the whole string read so far is one piece
                    self.fail[node], self.popped[node] = 0, 1
                    continue
                at, count = self.fail[parent], self.popped[parent]
                while at >= 0 and symbol not in self.children[at]:
                    count += self.popped[at]
                    at = self.fail[at]
                if at >= 0:
                    self.fail[node], self.popped[node] = self.children[at][symbol], count

    def count(self, symbols: bytes) -> int:
        """The number of pieces of a word, its end included; 1 if it cannot be split."""
        node = total = 0
        for symbol in (*symbols, END):
            while symbol not in self.children[node]:
                total += self.popped[node]
                node = self.fail[node]
                if node < 0 or not node and symbol not in self.children[0]:
                    return 1
            node = self.children[node][symbol]
        while node:
            total += self.popped[node]
            node = self.fail[node]
        return total if node == 0 else 1


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable characters
    stand for themselves, the others follow from code point 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str | None = None) -> list[tuple[int, ...]]:
    """The pieces of a byte-level vocabulary with word ends, by default ``word_bpe_49k.json``
    in the folder that TOKENIZER_DIR names, without its special tokens."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        model = json.load(file)
    letters, special = byte_letters(), {t["content"] for t in model["added_tokens"]}
    pieces = []
    for piece in model["model"]["vocab"]:
        if piece not in special:
            body = piece.removesuffix("</w>")
            pieces.append(tuple(letters[c] for c in body) + ((END,) if piece != body else ()))
    return pieces


def _counter(automaton):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = automaton.value, {}

        def pieces(run_: bytes) -> int:
            text = run_.decode("utf-8", "replace").lower()
            return sum(counter.count(word.encode()) for word in WORDS.findall(text))

        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1).cast(pa.binary()):
                runs, total = (text.as_py() or b"").split(), 0
                for run_ in runs:
                    count = known.get(run_)
                    if count is None:
                        count = pieces(run_)
                        if len(run_) <= REMEMBERED_BYTES:
                            if len(known) >= REMEMBERED:
                                known.clear()
                            known[run_] = count
                    total += count
                words.append(len(runs))
                tokens.append(total)
            yield pa.record_batch(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    return run


def token_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, n_words, n_tokens`` for each row of ``docs(doc_id, text)``.

    ``n_words`` counts the runs between ASCII white space; ``n_tokens`` the greedy word
    pieces of the text in lower case, without special tokens.  Null and empty texts have
    neither.  Repeated rows are counted each; other columns are ignored."""
    automaton = docs.sparkSession.sparkContext.broadcast(PieceCounter(read_vocabulary(vocabulary)))
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_counter(automaton), f"doc_id {kind}, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of word-piece tokens of every document of the corpus."""
    return token_counts(text_table(spark, tables_dir, "documents"))
