"""Prepare the documents of a corpus for training: filter, deduplicate, decontaminate, tokenize.

Each stage takes the session, the documents that the stage before it left and the
folder of tables, and returns a DataFrame. :func:`run` writes every stage's result
to the shared folder and starts the next one from there.

Documents without a text, or left without a word, go with the recurring lines. Rows without an id
are kept like others, but never count as copies. Rows that share an id are taken for one
document: they stay or go together, so an id should be given once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aquifer.llm.decontamination import without_contaminated
from aquifer.llm.line_templates import drop_recurring_lines
from aquifer.llm.near_duplicates import near_duplicates
from aquifer.llm.pieces import pieces_of
from aquifer.llm.toxicity import train, without_toxic
from aquifer.session import stage, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a model of the table ``labels`` calls toxic."""
    return without_toxic(docs, train(docs, spark.read.parquet(table_path(sf_dir, "labels"))))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that recur across documents, and documents left without a word."""
    return drop_recurring_lines(docs).where(r"text rlike '[^\\x20\\x09-\\x0D]'")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id."""
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold an item of the table ``benchmark``."""
    return without_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text as SentencePiece ids; the text is what they decode to."""
    return pieces_of(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("recurring lines", drop_boilerplate),
    ("near-duplicates", keep_one_copy),
    ("benchmark items", drop_contaminated),
    ("pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the table ``documents`` through all stages; returns ``doc_id``, ``piece_ids`` and ``text``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, work in STAGES[:-1]:
        docs = stage(work(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
