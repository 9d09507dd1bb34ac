"""Small text tables for the tests.  All texts and credentials here are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, size int, row string"


def words(n: int, seed: int, vocabulary: int = 400) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def odd_documents(spark, texts: list[str | None] = ()):
    """``texts`` with ids from 0 on, then null, empty, blank, very long and repeated ones, and
    columns whose names operators might use themselves."""
    odd = [None, "", " \n\t ", "one", "é ß ünï", " ".join(words(120_000, 5, 90_000)), "same row twice"]
    rows = [(i, t, "en", "a", len(t or ""), "x", 1, None) for i, t in enumerate([*texts, *odd])]
    rows += [rows[-1], (None, "no id here", None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def empty_documents(spark):
    return spark.createDataFrame([], SCHEMA)
