"""Conversations put in reply order through the passages that messages quote.

Mail and forum messages repeat what they answer, line by line behind ``>``, and
often what that answered, behind ``>>``. The quotes tell which message a reply
belongs to, and are noise once that is known. Quoted sentences are normalised and
hashed, joined to the message of the conversation that wrote them first, and then
left out of the text. Everything is a column expression or a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquifer.session import stage

_QUOTED = r"^(?:[ \t]*>)+"
#: The line that mail programs put before a quote, in English, German, French and Spanish.
_INTRODUCTION = r"(?m)^[^>\n]*\b(?:wrote|writes|schrieb|a écrit|escribió)\s?:[ \t]*\n(?=[ \t]*>)"


def _sentences(text: Column) -> Column:
    """Hash and length of each sentence, whatever its case, punctuation and line breaks."""
    parts = F.split(F.lower(text), r"[.!?]+(?:\s+|\z)")
    plain = F.transform(parts, lambda part: F.trim(F.regexp_replace(part, r"[^\p{L}\p{N}]+", " ")))
    return F.transform(F.filter(plain, lambda part: part != ""), lambda part: F.struct(
        F.xxhash64(part).alias("sentence"), F.length(part).alias("size")
    ))


def _at_level(lines: Column, level: int | Column) -> Column:
    return F.transform(F.filter(lines, lambda line: line["level"] == level), lambda line: line["text"])


def read_quotes(messages: DataFrame) -> DataFrame:
    """Columns ``conv_id``, ``turn``, ``role``, ``own_text`` and ``sentences`` (level, hash and length of each).

    Level 0 is what the message says itself, level 1 what it quotes, level 2 what is quoted there, and so on.
    """
    text = F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), _INTRODUCTION, "")
    lines = F.transform(F.split(text, "\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, _QUOTED, 0), r"[ \t]", "")).alias("level"),
        F.regexp_replace(line, _QUOTED, "").alias("text"),
    ))
    levels = F.array_distinct(F.transform("lines", lambda line: line["level"]))
    hashed = F.flatten(F.transform(levels, lambda level: F.transform(
        _sentences(F.array_join(_at_level(F.col("lines"), level), " ")),
        lambda one: F.struct(level.alias("level"), one["sentence"].alias("sentence"), one["size"].alias("size")),
    )))
    return messages.select("conv_id", "turn", "role", lines.alias("lines")).select(
        "conv_id", "turn", "role", hashed.alias("sentences"),
        F.regexp_replace(F.array_join(_at_level(F.col("lines"), 0), "\n"), r"^\s+|\s+\z", "").alias("own_text"),
    )


def reply_links(parsed: DataFrame) -> DataFrame:
    """Columns ``conv_id``, ``turn`` and ``reply_to``: the message that most of a message's quotes come from.

    The outermost quotes decide; deeper ones repeat what that message answered
    itself and count only where no outer one is known. Among equals the latest
    message wins. A sentence belongs to the message that wrote it first.
    """
    said = parsed.select("conv_id", "turn", F.inline("sentences"))
    first = said.where("level = 0").groupBy("conv_id", "sentence").agg(F.min("turn").alias("source"))
    found = said.where("level > 0").join(first, ["conv_id", "sentence"]).where("source < turn")
    weighed = found.groupBy("conv_id", "turn", "level", "source").agg(F.sum("size").alias("size"))
    best = F.max_by("source", F.struct(-F.col("level"), F.col("size"), F.col("source")))
    return weighed.groupBy("conv_id", "turn").agg(best.alias("reply_to"))


def thread_places(links: DataFrame) -> DataFrame:
    """Columns ``conv_id``, ``turn``, ``reply_to``, ``thread`` (first message) and ``depth`` of each reply.

    Every pass doubles the distance that a reply looks back, so a chain of n
    replies takes about log2(n) passes.
    """
    current = stage(
        links.withColumns({"thread": F.col("reply_to"), "depth": F.lit(1).cast("long"), "open": F.lit(True)}), "threads"
    )
    while not current.where("open").isEmpty():
        above = current.select(
            "conv_id", F.col("turn").alias("thread"), F.col("thread").alias("next_thread"), F.col("depth").alias("more"),
            F.col("open").alias("still_open"),
        )
        # Only replies whose thread may go further back are looked up again.
        moved = current.where("open").join(above, ["conv_id", "thread"], "left").select(
            "conv_id", "turn", "reply_to", F.coalesce("next_thread", "thread").alias("thread"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.coalesce("still_open", F.lit(False)).alias("open"),
        )
        current = stage(current.where("not open").unionByName(moved), "threads")
    return current.drop("open")


def reply_ordered(messages: DataFrame) -> DataFrame:
    """Order the messages of each conversation by reply and leave out what they quote.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns one row
    per message with ``reply_to`` (turn of the message it answers, null if it
    quotes none), ``thread`` (turn of its thread's first message), ``depth``
    (replies since then) and ``text`` without quotes, sorted by conversation,
    thread, depth and turn: a message stands after the one it answers. Messages
    without a conversation or turn answer nothing, null texts become empty, and rows that
    repeat a turn share its place.
    """
    parsed = stage(read_quotes(messages), "quotes")
    places = thread_places(reply_links(parsed))
    return (
        parsed.join(places, ["conv_id", "turn"], "left")
        .select(
            "conv_id", F.coalesce("thread", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"),
            "turn", "reply_to", "role", F.col("own_text").alias("text"),
        )
        .orderBy("conv_id", "thread", "depth", "turn")
    )
