"""Gap-free row numbering in a key order, at any scale.

``monotonically_increasing_id`` leaves gaps and a global window puts every row
in one task, so neither gives exact row numbers on a large table. All rows are
numbered by :func:`number_rows`: sorted once into key ranges and stored, with
offsets from a small table of range sizes. :func:`number_distinct` numbers
distinct rows with a copy count, where few are left after collapsing: a window
runs inside each range, and copies are expanded back in bounded chunks. Its range
edges are fixed literals, so a recomputed task reproduces its rows exactly.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aquifer.session import stage

COPIES = "_copies"
FIRST = "_first"
_BUCKET = "_range"
_KEY = "_range_key"

# Copies of one row expanded by one generator call; larger groups are split.
EXPAND_CHUNK = 1 << 16

def default_ranges(spark: SparkSession) -> int:
    """Number of key ranges: the session's number of shuffle partitions, at any input size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ordered_number(df: DataFrame, key: str) -> Column:
    """The key as a double in the same order: nulls are the lowest number, NaN the highest."""
    number = _as_number(df, key)
    return F.when(number.isNull(), F.lit(float("-inf"))).when(F.isnan(number), F.lit(float("inf"))).otherwise(number)


def _as_number(df: DataFrame, key: str) -> Column:
    """The key as a double (dates by day, times by microsecond)."""
    dtype = df.schema[key].dataType
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(key)).cast("double")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(key).cast("timestamp")).cast("double")
    if isinstance(dtype, T.NumericType):
        return F.col(key).cast("double")
    raise TypeError(f"the first ordering column {key!r} must be numeric, a date or a timestamp, not {dtype}")


def _range_column(df: DataFrame, key: str, ranges: int, sample: DataFrame | None = None) -> DataFrame:
    """Add the key range of every row, cut at approximate quantiles of ``key``.

    The quantiles are taken over ``sample`` when given (for example the
    uncollapsed input, whose key column is a cheap pruned scan).
    """
    if ranges <= 1:
        return df.withColumn(_BUCKET, F.lit(0.0))
    probs = [i / ranges for i in range(1, ranges)]
    source = df if sample is None else sample
    cuts = source.select(_as_number(source, key).alias(_KEY)).approxQuantile(_KEY, probs, 0.25 / ranges)
    cuts = sorted({c for c in cuts if c is not None and math.isfinite(c)})
    if not cuts:
        return df.withColumn(_BUCKET, F.lit(0.0))
    keyed = df.withColumn(_KEY, ordered_number(df, key))
    splits = [float("-inf"), *cuts, float("inf")]
    return Bucketizer(splits=splits, inputCol=_KEY, outputCol=_BUCKET).transform(keyed).drop(_KEY)


def value_ranges(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``<column>_range`` for each of the double ``columns``: value ranges of about equally many rows, rising with the value.

    There are as many ranges as the session has shuffle partitions. Nulls fall into the lowest range, NaN into the highest.
    """
    count = default_ranges(df.sparkSession)
    quantiles = df.approxQuantile(columns, [i / count for i in range(1, count)], 0.25 / count)
    splits = [[float("-inf"), *sorted({c for c in cuts if math.isfinite(c)}), float("inf")] for cuts in quantiles]
    keys = [f"{c}_key" for c in columns]
    keyed = df.withColumns({
        key: F.when(F.isnan(c), F.lit(float("inf"))).otherwise(F.coalesce(c, F.lit(float("-inf")))) for key, c in zip(keys, columns)
    })
    ranges = [f"{c}_range" for c in columns]
    # A single range needs a split inside it.
    splits = [cuts if len(cuts) > 2 else [cuts[0], 0.0, cuts[1]] for cuts in splits]
    return Bucketizer(splitsArray=splits, inputCols=keys, outputCols=ranges).transform(keyed).drop(*keys)


def tie_breaker(seed: int = 17) -> Column:
    """Small random numbers, which spread rows with equal keys over the tasks of a sort and pack well in its shuffle."""
    return (F.rand(seed) * 1024).cast("int")


def last_of_share(df: DataFrame, group: str, key: str, tenths: int, rows: str, last: str) -> DataFrame:
    """For each ``group`` the size of its first ``tenths`` tenths by ``key``, rounded down, and the key of their last row.

    The key has no repeats within a group. Rows are counted in ranges of the key, and only those of the range in which
    a group's share ends are sorted. Groups whose share is empty are left out.
    """
    ranged = _range_column(df.select(group, key), key, default_ranges(df.sparkSession))
    whole = Window.partitionBy(group)
    upto = whole.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, 0)
    totals = ranged.groupBy(group, _BUCKET).agg(F.count(F.lit(1)).alias("_rows"))
    ends = totals.select(
        group, _BUCKET, "_rows", F.sum("_rows").over(upto).alias("_upto"), F.floor(F.sum("_rows").over(whole) * tenths / 10).alias(rows)
    ).where(f"{rows} > _upto - _rows and {rows} <= _upto")
    near = ranged.join(ends, [group, _BUCKET]).withColumn("_row", F.row_number().over(whole.orderBy(key)))
    return near.where(f"_row = {rows} - (_upto - _rows)").select(group, rows, F.col(key).alias(last))


def collapse_copies(df: DataFrame) -> DataFrame:
    """Distinct rows of ``df`` with their number of copies in ``_copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))


def number_distinct(collapsed: DataFrame, order_by: list[str], ranges: int,
                    sample: DataFrame | None = None) -> DataFrame:
    """Give each distinct row the number of its first copy in ``_first`` (from 0).

    ``collapsed`` carries ``_copies``. Rows are ordered by ``order_by``, then by
    the remaining columns, so the order is total.
    """
    rest = [c for c in collapsed.columns if c not in order_by and c != COPIES]
    ranged = _range_column(collapsed, order_by[0], ranges, sample)
    order = [F.col(c).asc_nulls_first() for c in order_by + rest]
    inside = Window.partitionBy(_BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(COPIES).over(inside), F.lit(0)))
    totals = ranged.groupBy(_BUCKET).agg(F.sum(COPIES).alias("_range_rows"))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_BUCKET, F.coalesce(F.sum("_range_rows").over(before), F.lit(0)).alias("_offset"))
    # One row per key range, whose number is a setting.
    joined = local.join(F.broadcast(offsets), _BUCKET)
    return joined.withColumn(FIRST, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        _BUCKET, "_local", "_offset"
    )


def expand_copies(df: DataFrame, id_col: str, start: int | Column = 0, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Turn each row with ``_copies`` and ``_first`` back into its copies, numbered.

    Copy k gets ``start + _first + k``. Copies are cut into chunks that are
    spread over tasks before they are generated, so a row repeated by a third
    of the table is expanded by many tasks.
    """
    one = F.lit(1).cast("bigint")
    parts = default_ranges(df.sparkSession)
    chunks = df.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col(COPIES) - one) / chunk)))
    ).repartition(parts, FIRST, "_chunk")
    last = F.least(F.col(COPIES), (F.col("_chunk") + one) * chunk) - one
    copies = chunks.withColumn("_k", F.explode(F.sequence(F.col("_chunk") * chunk, last)))
    start_col = start if isinstance(start, Column) else F.lit(start).cast("bigint")
    return copies.withColumn(id_col, (start_col + F.col(FIRST) + F.col("_k")).cast("bigint")).drop(
        "_k", "_chunk", COPIES, FIRST
    )


def number_rows(
    df: DataFrame,
    order_by: list[str],
    id_col: str = "row_id",
    start: int = 0,
    unique: bool = False,
    ranges: int | None = None,
) -> DataFrame:
    """Number all rows ``start, start+1, ...`` without gaps in ``order_by`` order.

    Ties are broken by the other columns; identical rows share a position
    range and their mutual order does not matter. With ``unique=True`` the
    caller promises that ``order_by`` has no repeats. The rows are sorted once
    into ``ranges`` parts and stored with their place in the part; a table of part sizes gives the offsets.
    """
    _as_number(df, order_by[0])
    rest = [] if unique else [c for c in df.columns if c not in order_by]
    order = [F.col(c).asc_nulls_first() for c in order_by + rest]
    parts = df.repartitionByRange(ranges or default_ranges(df.sparkSession), *order, *([] if unique else [tie_breaker()]))
    placed = stage(parts.sortWithinPartitions(*order).withColumn(FIRST, F.monotonically_increasing_id()), "numbered")
    # The id holds the number of the part above 33 bits for the place in it.
    placed = placed.withColumns({_BUCKET: F.shiftright(FIRST, 33), FIRST: F.col(FIRST).bitwiseAND((1 << 33) - 1)})
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = totals.select(_BUCKET, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    numbered = placed.join(F.broadcast(offsets), _BUCKET)
    return numbered.withColumn(id_col, F.lit(start) + F.col("_offset") + F.col(FIRST)).drop(_BUCKET, FIRST, "_offset")


def zip_by_position(left: DataFrame, left_order: list[str], right: DataFrame, right_order: list[str],
                    position: str = "position") -> DataFrame:
    """Put two tables side by side by row position.

    Each side is numbered without gaps in its own order, then the two are
    joined on the number with a full outer join, so the longer side's extra
    rows keep nulls on the other side. Column names must not overlap.
    """
    overlap = (set(left.columns) & set(right.columns)) - {position}
    if overlap:
        raise ValueError(f"both sides have columns {sorted(overlap)}")
    a = number_rows(left, left_order, id_col=position)
    b = number_rows(right, right_order, id_col=position)
    return a.join(b, position, "full")


def number_file_rows(lines: DataFrame, position: str = "position") -> DataFrame:
    """Number the rows of files 0, 1, ... without gaps, in the order in which they stand there.

    ``lines`` is a frame as read from the files, which follow each other by name.
    Rows are stored with a running number, which has no gaps inside a split of a file; a table of
    split sizes gives the offsets.
    """
    split = ["_file", "_start"]
    placed = stage(lines.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_row"),
    ), "lines")
    before = Window.orderBy(*split).rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(*split).agg(F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_lowest"))
    offsets = sizes.select(*split, (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_lowest")).alias("_offset"))
    # One row per split.
    return placed.join(F.broadcast(offsets), split).withColumn(position, F.col("_offset") + F.col("_row")).drop(*split, "_row", "_offset")


def replicate_copies(df: DataFrame, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Turn each row with ``_copies`` back into that many identical rows.

    Like :func:`expand_copies` without numbering; large groups are cut into
    chunks spread over tasks before they are generated.
    """
    return expand_copies(df.withColumn(FIRST, F.xxhash64(*df.columns)), "_copy", 0, chunk).drop("_copy")
