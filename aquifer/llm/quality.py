"""Quality rules that clean a document line by line before they judge it.

Pages carry menus, notices and decoration between sound paragraphs. Rules on
punctuation, navigation and boilerplate look at one line at a time and remove
those that fail. A document is rejected only if little of it is left, if it is
very short, or if it repeats itself. Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifer.session import table_path

WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: Share of a document's words that the line rules may remove.
MOST_REMOVED_PERCENT = 50
WINDOW_WORDS = 5

#: Phrases of notices and menus in English, French, German and Spanish.
BOILERPLATE = (
    "all rights reserved|terms of (?:use|service)|privacy policy|cookie|licensed under|released under the|javascript|"
    "click here|sign up|log in|subscribe|share this|read more|tous droits réservés|mentions légales|alle rechte vorbehalten|"
    "impressum|datenschutz|todos los derechos reservados|aviso legal"
)
#: Entries of a menu that stands in a column have at most so many words and no punctuation at their end.
_ENTRY_WORDS = 4
_NO_ENTRY = r"""[.!?:;,…"'”’»)\]][ \t\r]*\z"""
#: Words that a line with a boilerplate phrase may have to count as boilerplate.
_NOTICE_WORDS = 20


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """Array of the words of a text: runs without ASCII white space."""
    return F.array_remove(F.split(text, WHITE_SPACE + "+"), "")


def bad_line(line: Column) -> Column:
    """True for a line that is decoration, navigation or boilerplate rather than prose."""
    words = F.regexp_count(line, F.lit(WORD + "+"))
    marks = F.regexp_count(line, F.lit(r"[#*$%&|<>{}\\^~=»›•]|[!?]{2}"))
    notice = (words <= _NOTICE_WORDS) & F.lower(line).rlike(BOILERPLATE)
    return let(F.struct(words.alias("words"), marks.alias("marks")), lambda n: 4 * n["marks"] > n["words"]) | notice


def in_menu(entries: Column, k: Column) -> Column:
    """True if place ``k`` of a boolean array lies in a run of three or more true values."""
    at = [F.get(entries, k + step) for step in range(-2, 3)]
    return F.coalesce((at[0] & at[1] & at[2]) | (at[1] & at[2] & at[3]) | (at[2] & at[3] & at[4]), F.lit(False))


def prose_lines(lines: Column) -> Column:
    """The lines that are neither bad on their own nor an entry of a menu with one entry a line."""
    entries = F.transform(lines, lambda line: (F.regexp_count(line, F.lit(WORD + "+")) <= _ENTRY_WORDS) & ~line.rlike(_NO_ENTRY))
    return let(entries, lambda found: F.filter(lines, lambda line, k: ~in_menu(found, k) & ~bad_line(line)))


def repeated_words(words: Column) -> Column:
    """Number of words inside runs of five that occur twice or more, the first occurrence included."""

    def runs(hashes: Column) -> Column:
        place = F.sequence(F.lit(0), F.size(hashes) - WINDOW_WORDS)
        return F.transform(place, lambda k: F.xxhash64(*[F.get(hashes, k + i) for i in range(WINDOW_WORDS)]))

    def covered(places: Column) -> Column:
        gap = F.transform(places, lambda at, k: F.least(F.coalesce(F.get(places, k + 1) - at, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
        return F.aggregate(gap, F.lit(0).cast("long"), lambda total, words: total + words)

    def places(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda run, k: F.struct(run.alias("run"), k.alias("at"))))
        return let(placed, lambda all_runs: F.sort_array(F.transform(
            F.filter(all_runs, lambda one, k: F.coalesce(one["run"] == F.get(all_runs, k - 1)["run"], F.lit(False))
                     | F.coalesce(one["run"] == F.get(all_runs, k + 1)["run"], F.lit(False))),
            lambda one: one["at"],
        )))

    none = F.lit(0).cast("long")
    return F.when(F.size(words) < WINDOW_WORDS, none).otherwise(
        let(F.transform(words, lambda word: F.xxhash64(word)), lambda hashes: let(runs(hashes), lambda found: F.when(
            F.size(F.array_distinct(found)) == F.size(found), none
        ).otherwise(let(places(found), covered))))
    )


def judge_documents(documents: DataFrame) -> DataFrame:
    """Clean the lines of every whole text and say whether the document is worth keeping.

    Returns ``doc_id``, counts over the whole text (``n_words``; ``word_chars``,
    characters in words; ``n_symbols``, decoration marks; ``n_dup_lines``, lines
    equal to an earlier one; ``n_repeat_words``), ``base_failed`` (too short or too
    repetitive), ``kept``, ``clean_text`` without the failed lines and
    ``n_clean_words``. A null text counts as empty, and an empty one fails.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        let(words_of(text), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
        )).alias("words"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(filled, lambda lines: F.struct(
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            F.array_join(prose_lines(lines), "\n").alias("clean_text"),
        )).alias("lines"),
    )
    n_words, repeated = F.col("words.n_words"), F.col("words.n_repeat_words")
    failed = (n_words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * n_words)
    left = F.regexp_count("clean_text", F.lit(WORD + "+")).cast("long")
    return (
        counts.select(
            "doc_id", n_words.alias("n_words"), "words.word_chars", "n_symbols", "lines.n_dup_lines",
            repeated.alias("n_repeat_words"), failed.alias("base_failed"), "lines.clean_text",
        )
        .withColumn("n_clean_words", left)
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & (100 * F.col("n_clean_words") >= (100 - MOST_REMOVED_PERCENT) * F.col("n_words"))).alias("kept"),
            "clean_text", "n_clean_words",
        )
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document of the table ``documents``."""
    return judge_documents(spark.read.parquet(table_path(tables_dir, "documents")))
