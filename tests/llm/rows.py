"""Made-up documents with the oddities that real tables have."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lines string, score double, component_id string, term string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "su", "to", "ri", "va", "du", "pe") for b in ("", "n", "ras", "tel", "mo", "dik", "sha", "wen")]


def prose(draw: random.Random, words: int) -> str:
    return " ".join(draw.choices(WORDS, k=words))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A table of (doc_id, text) with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "x", 0.5, "y", None) for row in rows], SCHEMA)


def odd_rows() -> list[tuple]:
    """Null, empty and very long texts, repeated rows and ids, and rows without an id."""
    draw = random.Random(1)
    long = prose(draw, 30_000)
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, long), (5, "x" * 50_000), (6, "é漢🎉 \u00a0 '\u0301"), (7, "same words here"),
        (7, "same words here"), (8, "same words here"), (None, "no id at all"), (None, None), (9, "a\r\n\r\nb\n"), (10, "<|endoftext|> ok"),
    ]
