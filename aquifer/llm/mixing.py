"""Mix sources to target weights.

Each source has a budget of words. A small source may have to repeat: it gives as
many whole passes over its documents as fit the budget, and the rest comes from the
documents whose hash lies below a threshold. The threshold is found with histograms:
words are summed by source and leading hash bits, then only the bucket in which the
budget ends is looked at more closely, until it holds one document, which is taken in
part. A smaller budget therefore always picks a subset of what a larger one picks, and
nothing is sorted. Everything is a column expression, an aggregation or a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aquifer.llm.quality import WORD
from aquifer.session import stage, table_path

#: Times that a document may enter the mix.
MOST_REPEATS = 3
#: Hash bits by which one pass tells buckets apart, and bits of a hash.
_STEP_BITS = 12
_HASH_BITS = 60


def mix_sources(documents: DataFrame, weights: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Say how many words of each document a mix with the given weights takes.

    ``weights`` has ``source`` and ``weight`` (above 0), one row per source; they share as many words as
    ``documents`` has. A source gives at most ``most_repeats`` times its own words; what it
    can't give goes to the others by weight. Returns one row per document: ``doc_id``,
    ``source``, ``size`` (words of the text; a null or empty text has none), ``source_size``,
    ``target`` (words wanted from its source) and ``taken``. Whole passes count fully, so a
    document with 10 words and ``taken`` 24 stands in the mix twice, then with its first 4 words.

    Documents without a source are a source of their own. Documents whose source has no
    weight are left out. Copies of a row are told apart by where they are stored.
    """
    text = F.col("text").cast("string")
    sized = stage(
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count(text, F.lit(WORD + "+")), F.lit(0)).cast("long").alias("size"),
            _unsigned(F.xxhash64("doc_id", text)).alias("hash"),
            _unsigned(F.xxhash64(F.monotonically_increasing_id())).alias("copy_hash"),
        ),
        "sizes",
    )
    sources = stage(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats), "targets")
    budgets = sources.select("source", (F.round("target").cast("long") % F.nullif("source_size", F.lit(0))).alias("left"))
    ends = _thresholds(sized, budgets.where("left > 0"))
    planned = sources.join(ends, sources["source"].eqNullSafe(ends["end_source"]), "left").withColumnRenamed("source", "planned_source")
    place, end = F.struct("hash", "copy_hash"), F.struct("end_hash", "end_copy_hash")
    part = F.when(place < end, F.col("size")).when(place == end, F.col("end_words")).otherwise(0)
    passes = F.floor(F.round("target") / F.nullif("source_size", F.lit(0)))
    return sized.join(planned, F.col("source").eqNullSafe(F.col("planned_source"))).select(
        "doc_id", "source", "size", "source_size", "target",
        F.coalesce(passes * F.col("size") + part, F.lit(0)).cast("long").alias("taken"),
    )


def source_targets(sizes: DataFrame, weights: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Columns ``source``, ``source_size`` and ``target``: each source's share of all words.

    Sources that can't fill their share give all they may. Ordered by the share at which that happens,
    the words for one unit of weight rise as long as further sources are full, and fall afterwards.
    The tables hold one row per source.
    """
    named = weights.select(F.col("source").cast("string").alias("weighted"), F.col("weight").cast("double").alias("weight"))
    most = (F.col("source_size") * most_repeats).cast("double")
    known = sizes.join(named, sizes["source"].eqNullSafe(named["weighted"])).withColumn("full_at", most / F.col("weight"))
    before = Window.orderBy("full_at", "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    words_left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    shared = known.withColumn("unit", words_left / weight_left).withColumn("unit", F.max("unit").over(everything))
    return shared.select("source", "source_size", F.least(most, F.col("unit") * F.col("weight")).alias("target"))


def _unsigned(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - _HASH_BITS)


def _thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """The document at which each budget ends when documents are taken by rising hash.

    ``budgets`` has ``source`` and ``left``, fewer words than the source holds. Returns
    ``end_source``, ``end_hash``, ``end_copy_hash`` and ``end_words``, the words that this document still gives.
    """
    open_ends = budgets.select(F.col("source").alias("end_source"), "left", F.lit(0).cast("long").alias("prefix"))
    found = None
    bits = list(range(_HASH_BITS - _STEP_BITS, -1, -_STEP_BITS))
    for column, shift in [(column, shift) for column in ("hash", "copy_hash") for shift in bits]:
        bucket = F.shiftrightunsigned(column, shift)
        inside = F.shiftrightunsigned(column, shift + _STEP_BITS) == F.col("prefix")
        if column == "copy_hash":  # only rows that are equal in everything have the same hash
            inside = inside & (F.col("hash") == F.col("end_hash"))
        at_end = sized.join(open_ends, F.col("source").eqNullSafe(F.col("end_source")) & inside)
        buckets = at_end.groupBy("end_source", "left", bucket.alias("bucket")).agg(
            F.sum("size").alias("words"), F.count("*").alias("documents"), F.min(F.struct("hash", "copy_hash")).alias("first"),
        )
        up_to = F.sum("words").over(Window.partitionBy("end_source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0))
        ends = stage(
            buckets.withColumn("up_to", up_to).where("up_to > left and up_to - words <= left").select(
                "end_source", (F.col("left") - F.col("up_to") + F.col("words")).alias("left"), F.col("bucket").alias("prefix"),
                "documents", F.col("first.hash").alias("end_hash"), F.col("first.copy_hash").alias("end_copy_hash"),
            ),
            "ends",
        )
        single = ends.where("documents = 1")
        found = single if found is None else found.unionByName(single)
        open_ends = ends.where("documents > 1").drop("documents", "end_copy_hash")
        if column == "hash" and shift == 0:
            open_ends = open_ends.withColumn("prefix", F.lit(0).cast("long"))
        elif column == "hash":
            open_ends = open_ends.drop("end_hash")
        if open_ends.isEmpty():
            break
    return found.select("end_source", "end_hash", "end_copy_hash", F.col("left").alias("end_words"))


def cycled_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Weights for the sources of ``documents`` in the order of their names, nulls last: those of ``cycle``, again and again."""
    names = documents.select(F.col("source").cast("string").alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return names.select("source", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int")).alias("weight"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the table ``documents``: its sources, by name, weigh 1, 2, 3, 1, 2, 3 and so on."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return mix_sources(documents, cycled_weights(documents, (1, 2, 3))).drop("source")
