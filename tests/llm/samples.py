"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, part int"

ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "two words",
    "a b c\u0085d e\x1cf",
    "The End. the end. THE END. the end.",
    "same line\nsame line\n\nother line\nsame line",
    "é è ê É İstanbul ΣΣ straße 你好 \U0001f600 ́x",
    "it's they'll <|endoftext|> <|startoftext|> don't  stop   ",
    "# * $ % & | < > ### *** 123 4567 8.9 ,.;:!? a.b, c.d.",
    "x" * 5000,
    "word " * 3000,
]


def documents(spark: SparkSession, texts: list, first_id: int = 0) -> DataFrame:
    """One row per text, with columns beside those of a corpus, some named like columns of the library."""
    rows = [
        (first_id + i, text, "en", None if i % 7 == 3 else f"s{i % 3}", len(text or ""), 7, 7)
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Random words in sentences and lines."""
    pick = random.Random(seed)
    words = [f"{pick.choice('abcdeé')}{pick.randrange(vocabulary):x}{pick.choice(['', '', ',', '.', chr(10)])}" for _ in range(n_words)]
    return " ".join(words)
