"""Every corpus operator takes odd rows and empty tables, and returns a row for each input row."""

from __future__ import annotations

import os

import pytest

from aquifer.llm import (
    decontamination, line_templates, main_text, near_duplicates, personal_data, pieces, quality, quotations, token_files, toxicity,
)
from aquifer.llm.labelled_pages import labelled_pages
from tests.llm.rows import documents, odd_rows


def _files(df, path: str):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        token_files.write_token_files(df, file.read(), path)
    return token_files.token_positions(df.sparkSession, path)


PER_ROW = {
    "pieces": lambda df, path: pieces.pieces_of(df),
    "quality": lambda df, path: quality.judge_documents(df),
    "toxicity": lambda df, path: toxicity.score(df, toxicity.train(df, df.selectExpr("doc_id", "1 as toxic"))),
    "personal data": lambda df, path: personal_data.find_personal_data(df),
    "line templates": lambda df, path: line_templates.drop_recurring_lines(df),
    "near-duplicates": lambda df, path: near_duplicates.near_duplicates(df),
    "token files": _files,
}


@pytest.mark.parametrize("name", PER_ROW)
@pytest.mark.parametrize("rows", [odd_rows(), []], ids=["odd", "empty"])
def test_one_result_per_row(spark, scratch_dir, name, rows):
    found = PER_ROW[name](documents(spark, rows), f"{scratch_dir}/files").select("doc_id").collect()
    assert sorted(r.doc_id or 0 for r in found) == sorted(i or 0 for i, _ in rows)


def test_benchmark_search_on_odd_and_empty_tables(spark):
    items = spark.createDataFrame([(1, "same words here"), (2, None), (3, ""), (4, "same words here")], "item_id long, text string")
    found = decontamination.contaminated_documents(documents(spark, odd_rows()), items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(7, 1), (7, 4), (8, 1), (8, 4)}
    assert decontamination.contaminated_documents(documents(spark, []), items).isEmpty()
    assert decontamination.contaminated_documents(documents(spark, odd_rows()), items.limit(0)).isEmpty()
    left = decontamination.without_contaminated(documents(spark, odd_rows()), items)
    assert left.count() == len(odd_rows()) - 3 and left.columns == documents(spark, []).columns


def test_pages_without_an_article(spark):
    schema = "page_id long, url string, html string, text string"
    rows = [(1, None, None, "x"), (2, "u", "", None), (3, "u", "<p", None), (4, "u", "<!-- open", None), (5, "u", "<div>" * 3000, None)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, schema), main_text.fit(labelled_pages(1), passes=5))
    assert sorted(r.page_id for r in found.where("n_chars = length(text)").collect()) == [1, 2, 3, 4, 5]


def test_messages_without_conversation_turn_or_text(spark):
    schema = "conv_id long, turn long, role string, text string, thread string"
    rows = [(1, 0, "user", None, "x"), (1, None, None, "> hi", None), (None, 1, "user", "", None), (2, 0, "user", "hi", None), (2, 0, "user", "hi", None)]
    assert quotations.reply_ordered(spark.createDataFrame(rows, schema)).count() == len(rows)
    assert quotations.reply_ordered(spark.createDataFrame([], schema)).isEmpty()
