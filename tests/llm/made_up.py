"""Small document tables invented for the tests, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, key int, `row` int"


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] = ("a",)) -> DataFrame:
    """One row per text, ids from 0, with extra columns whose names operators use inside."""
    rows = [
        (i, text, "en", sources[i % len(sources)], len(text or ""), "x", 1, None)
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, n_words: int) -> str:
    """Made-up words, a fifth of them common English ones."""
    dice = random.Random(seed)
    letters = "etaoinshrdlu"
    return " ".join(
        dice.choice(["the", "of", "and", "to", "in"])
        if dice.random() < 0.2
        else "".join(dice.choices(letters, k=dice.randint(2, 9)))
        for _ in range(n_words)
    )
