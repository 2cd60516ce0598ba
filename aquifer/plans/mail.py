"""Conversations of a mailing list, from the lines that its messages quote.

No header names the message that a reply answers; only quoted lines do. Most of them stand in a few messages
and are simply joined. Greetings, names and ``+1`` stand in thousands: for these, all combinations in a message
are looked up, each in the latest earlier message that has it, so their pairs are never formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aquifer.session import stage
from aquifer.sources.tables import read_table

#: Messages with a line from which the line is common.
COMMON_LINE = 50
#: Common lines of a message up to which their combinations are looked up; the few messages with more are compared directly.
MOST_COMBINED = 8


def written_and_quoted(messages: DataFrame) -> DataFrame:
    """Columns ``mail_id``, ``at`` (place in time), ``own`` and ``quoted``: hashes of the different lines of each message.

    Lines are trimmed. Quotes within quotes, which repeat what the answered message quoted, and empty lines don't count.
    """
    def trimmed(line: Column) -> Column:
        return F.btrim(line, F.lit(" \t\r"))

    def hashes(lines: Column) -> Column:
        return F.array_distinct(F.transform(F.filter(lines, lambda line: line != ""), lambda line: F.xxhash64(line)))

    parted = messages.select("mail_id", F.struct("sent_at", "mail_id").alias("at"), F.transform(F.split("body", "\n"), trimmed).alias("lines"))
    quotes = F.transform(F.filter("lines", lambda line: line.startswith(">")), lambda line: trimmed(F.substring(line, 2, F.length(line))))
    none = F.array().cast("array<bigint>")
    return parted.select(
        "mail_id", "at", F.coalesce(hashes(F.filter("lines", lambda line: ~line.startswith(">"))), none).alias("own"),
        F.coalesce(hashes(F.filter(quotes, lambda line: ~line.startswith(">"))), none).alias("quoted"),
    )


def answered_messages(lines: DataFrame) -> DataFrame:
    """Columns ``mail_id`` and ``reply_to``: the earlier message that wrote most of a message's quotes, the latest of several."""
    own = lines.select("mail_id", "at", F.explode("own").alias("line"))
    quoted = lines.select("mail_id", "at", F.explode("quoted").alias("line"))
    common = stage(own.groupBy("line").agg(F.count("*").alias("messages")).where(F.col("messages") > COMMON_LINE).select("line"), "common")

    def common_of(side: DataFrame) -> DataFrame:
        found = side.join(common, "line").groupBy("mail_id").agg(F.first("at").alias("at"), F.sort_array(F.collect_list("line")).alias("common"))
        return found.withColumn("many", F.size("common") > MOST_COMBINED)

    writers, readers = stage(common_of(own), "writers"), stage(common_of(quoted), "readers")

    # Rare lines, and all lines of messages with very many common ones, give pairs whose quotes are counted.
    def pairs(written: DataFrame, read: DataFrame) -> DataFrame:
        earlier = written.select("line", F.col("mail_id").alias("source"), F.col("at").alias("source_at"))
        return read.join(earlier, "line").where("source_at < at").select("mail_id", "source")

    rare = pairs(own.join(common, "line", "left_anti"), quoted)
    wide_writers = pairs(own.join(writers.where("many"), "mail_id", "left_semi"), quoted)
    wide_readers = pairs(own, quoted.join(readers.where("many"), "mail_id", "left_semi"))
    candidates = rare.unionByName(wide_writers).unionByName(wide_readers).distinct()
    sources = lines.select(F.col("mail_id").alias("source"), F.col("at").alias("source_at"), "own")
    counted = candidates.join(lines.select("mail_id", "quoted"), "mail_id").join(sources, "source").select(
        "mail_id", F.size(F.array_intersect("quoted", "own")).alias("shared"), "source_at"
    )

    best = F.max(F.struct("shared", "source_at"))["source_at"]["mail_id"].alias("reply_to")
    return counted.unionByName(_latest_with_common(writers, readers)).groupBy("mail_id").agg(best)


def _latest_with_common(writers: DataFrame, readers: DataFrame) -> DataFrame:
    """For each combination of common lines that a message quotes, the latest earlier message that wrote all of them."""
    def bit(mask: Column, k: Column) -> Column:
        return F.floor(mask / F.pow(F.lit(2.0), k)) % 2 == 1

    masks = F.sequence(F.lit(1), (F.pow(F.lit(2.0), F.size("common")) - 1).cast("int"))
    combined = F.explode(F.transform(masks, lambda mask: F.filter("common", lambda line, k: bit(mask, k)))).alias("lines")

    def combinations(side: DataFrame, reads: bool) -> DataFrame:
        parts = side.where("not many").select("mail_id", "at", combined)
        return parts.select("mail_id", "at", F.xxhash64("lines").alias("key"), F.size("lines").alias("shared"), F.lit(reads).alias("reads"))

    # Days are searched apart, and the latest writer of the days before is carried on, so no task holds a whole combination.
    day = F.floor(F.unix_seconds("at.sent_at") / 86400).alias("day")
    asked = combinations(readers, True)
    events = combinations(writers, False).join(asked.select("key").distinct(), "key", "left_semi").unionByName(asked).select("*", day)
    writer = F.when(~F.col("reads"), F.col("at"))
    days = events.groupBy("key", "day").agg(F.max(writer).alias("latest"))
    before = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("key", "day", F.max("latest").over(before).alias("carried"))
    in_day = Window.partitionBy("key", "day").orderBy("at", F.desc("reads")).rowsBetween(Window.unboundedPreceding, -1)
    found = events.withColumn("in_day", F.max(writer).over(in_day)).where("reads").join(days, ["key", "day"])
    return found.select("mail_id", "shared", F.coalesce("in_day", "carried").alias("source_at")).where("source_at is not null")


def reading_order(links: DataFrame) -> DataFrame:
    """Columns ``mail_id``, ``conversation`` and ``position``: each message, then its replies by time, each with all below it.

    ``links`` has ``mail_id``, ``at`` and ``reply_to``. A walk around each tree of replies enters and leaves every message
    once; the steps are a chain, and every pass doubles the distance that each step looks ahead, so
    a conversation of n messages takes about log2(2n) passes, however deep it is.
    """
    siblings = Window.partitionBy("reply_to").orderBy("at")
    following = F.when(F.col("reply_to").isNotNull(), F.lead("mail_id").over(siblings))
    first_reply = links.where("reply_to is not null").groupBy(F.col("reply_to").alias("mail_id")).agg(F.min_by("mail_id", "at").alias("first_reply"))
    placed = links.withColumn("following", following).join(first_reply, "mail_id", "left")
    enter, leave = (lambda c: F.struct(F.col(c).alias("id"), F.lit(False).alias("left"))), (lambda c: F.struct(F.col(c).alias("id"), F.lit(True).alias("left")))
    steps = placed.select(F.inline(F.array(
        F.struct(enter("mail_id").alias("step"), F.when(F.col("first_reply").isNotNull(), enter("first_reply")).otherwise(leave("mail_id")).alias("next"),
                 F.lit(1).cast("long").alias("messages")),
        F.struct(leave("mail_id").alias("step"), F.when(F.col("following").isNotNull(), enter("following"))
                 .when(F.col("reply_to").isNotNull(), leave("reply_to")).alias("next"), F.lit(0).cast("long").alias("messages")),
    ))).withColumn("last", F.col("step.id"))
    steps = stage(steps, "walk")
    while not steps.where("next is not null").isEmpty():
        ahead = steps.select(F.col("step").alias("next"), F.col("next").alias("next_ahead"), F.col("messages").alias("more"), F.col("last").alias("last_ahead"))
        moved = steps.where("next is not null").join(ahead, "next").select(
            "step", F.col("next_ahead").alias("next"), (F.col("messages") + F.col("more")).alias("messages"), F.col("last_ahead").alias("last")
        )
        steps = stage(steps.where("next is null").unionByName(moved), "walk")
    # ``messages`` now counts from each step to the end of its walk, and ``last`` is the message that began the conversation.
    entered = steps.where("not step.left").select(F.col("step.id").alias("mail_id"), F.col("last").alias("conversation"), "messages")
    sizes = entered.where("mail_id = conversation").select("conversation", F.col("messages").alias("size"))
    return entered.join(sizes, "conversation").select("mail_id", "conversation", (F.col("size") - F.col("messages") + 1).alias("position"))


def mailing_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order the messages of the table ``mail_messages`` into conversations by who quotes whom.

    A message that quotes no earlier one begins a conversation, which has its number.
    """
    lines = stage(written_and_quoted(read_table(spark, sf_dir, "mail_messages").select("mail_id", "sent_at", "body")), "lines")
    links = stage(lines.select("mail_id", "at").join(answered_messages(lines), "mail_id", "left"), "replies")
    return reading_order(links).join(links.select("mail_id", "reply_to"), "mail_id").select("mail_id", "conversation", "reply_to", "position")
