"""Mixes of made-up sources: budgets are met to the word, smaller ones are nested in larger ones."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import DataFrame, SparkSession

from aquifer.llm import mixing

SCHEMA = "doc_id long, source string, text string, size string, target int, end_source int"


def _documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame([(*row, "x", 1, 2) for row in rows], SCHEMA)


def _weights(spark: SparkSession, weights: dict) -> DataFrame:
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def _targets(sizes: dict, weights: dict) -> dict:
    """Share the words by weight, stop sources at three times their size and share the excess again."""
    full, total = set(), sum(sizes.values())
    while True:
        left, weight = total - sum(3 * sizes[s] for s in full), sum(weights[s] for s in sizes if s not in full)
        targets = {s: 3 * sizes[s] if s in full else left * weights[s] / weight for s in sizes}
        above = {s for s in sizes if targets[s] > 3 * sizes[s]}
        if not above:
            return targets
        full |= above


def _mixed(spark: SparkSession, rows: list[tuple], weights: dict) -> list:
    return mixing.mix_sources(_documents(spark, rows), _weights(spark, weights)).collect()


def _some_rows(sources: list, seed: int) -> list[tuple]:
    draw = random.Random(seed)
    rows = [(i, draw.choice(sources), "w " * draw.choice([0, 1, 5, 30, 400])) for i in range(400)]
    return rows + [(1000 + i, sources[0], "hot " * 7) for i in range(300)]


def test_every_source_gives_its_share_to_the_word(spark):
    weights = {"b": 1.0, "a": 40.0, "c": 2.0, None: 3.0, "empty": 9.0}
    rows = [*_some_rows(["b", "a", "c", None], 1), (5000, "empty", None), (5001, "empty", " \n"), (None, "c", "no id")]
    found = _mixed(spark, rows, weights)
    assert len(found) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    assert sizes["a"] == sum(len(text.split()) for _, source, text in rows if source == "a")
    targets = _targets(sizes, weights)
    assert targets["a"] == 3 * sizes["a"]  # its weight asks for more
    assert {r.source: r.target for r in found} == pytest.approx(targets)
    assert dict(taken) == {source: round(target) for source, target in targets.items()}
    assert all(r.source_size == sizes[r.source] for r in found)


def test_a_smaller_budget_takes_a_subset(spark):
    rows = _some_rows(["a", "b"], 2)
    less, more = ({r.doc_id: r.taken for r in _mixed(spark, rows, {"a": a, "b": 1.0})} for a in (0.5, 0.7))
    of_a = [i for i, source, _ in rows if source == "a"]
    assert all(less[i] <= more[i] for i in of_a) and sum(less[i] for i in of_a) < sum(more[i] for i in of_a)


def test_copies_of_one_row_are_told_apart_and_reruns_agree(spark):
    rows = [(7, "a", "four words in here")] * 500 + [(8, "b", "w " * 1000)]
    first, again = (sorted(_mixed(spark, rows, {"a": 1.0, "b": 2.0})) for _ in range(2))
    assert first == again
    assert sum(r.taken for r in first if r.source == "a") == 1000  # one of three thousand words
    assert {r.taken for r in first if r.source == "a"} == {0, 4}


def test_no_documents_and_no_words(spark):
    assert _mixed(spark, [], {"a": 1.0}) == []
    assert [r.taken for r in _mixed(spark, [(1, "a", ""), (2, "b", None)], {"a": 1.0, "b": 1.0})] == [0, 0]


def test_weights_follow_the_order_of_names(spark):
    rows = [(i, source, "x") for i, source in enumerate(["b", "a", None, "é", "Z", "a"])]
    found = mixing.cycled_weights(_documents(spark, rows), (1, 2, 3)).collect()
    assert {r.source: r.weight for r in found} == {"Z": 1, "a": 2, "b": 3, "é": 1, None: 2}
