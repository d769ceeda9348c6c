"""Small tables for the corpus tests."""

from __future__ import annotations

import random

ODD_TEXTS = [None, "", " \t\n", "one", "one  two", "é" * 3, "word " * 5000]


def documents(spark, texts, **columns):
    """Rows of ``doc_id, text, lang, source`` with further columns that operators must ignore."""
    rows = [(i, text, columns.get("lang", "en"), f"src{i % 3}", "x", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, value string, id long")


def prose(seed: int, words: int, vocabulary: int = 3000) -> list[str]:
    """Made-up words; texts of different seeds share no long passage."""
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(words)]
