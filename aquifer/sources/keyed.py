"""Keyed tables on plain files: create if absent, upsert, compact, read current rows.

A key can be written many times; the row with the greatest sequence value
(a write number, or a (time, partition, offset) position) is the current one.

An upsert writes the rows of its batch to new files, then one small commit file that
names them. Readers take only what is committed, so an upsert that stops halfway
changes nothing, and a named batch that was committed before is skipped. After a
number of batches their files are merged: each month that they touched gets one base
sorted by key with one row a key, again switched by a single commit file. Several
writers may upsert and compact at once. Replaced files stay for queries that still read
them; a folder under ``rows`` that the latest base and later batches don't name can be deleted.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aquifer.functions.parsing import utc_day
from aquifer.operators.keyed import latest_by_key
from aquifer.session import path_exists, publish, published, read_text, subfolders

_FOLDER = "_batch"
_MONTH = "_month"
_NO_MONTH = "__HIVE_DEFAULT_PARTITION__"
_BASE = "base-"

#: A folder of rows and the months in it that count, or None for all.
Piece = list

#: Batches after which the months that they touched are merged.
COMPACT_AFTER = 20


def _month_of(ts_col: str) -> Column:
    """Month yyyy-MM (UTC) of a timestamp."""
    return F.date_format(utc_day(F.col(ts_col)), "yyyy-MM")


def _stored_month() -> Column:
    """Month of a stored row as its folder is named; null days have one too."""
    return F.coalesce(_MONTH, F.lit(_NO_MONTH))


class KeyedTable:
    """A table of ``schema`` rows keyed by ``key``; later sequence values win.

    ``day`` names a timestamp column of the key by whose month the files are partitioned.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: T.StructType, key: list[str], sequence: list[T.StructField],
        day: str | None = None, compact_after: int = COMPACT_AFTER,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key
        self.sequence = sequence
        self.day = day
        self.compact_after = compact_after
        folders = [T.StructField(name, T.StringType()) for name in ([_FOLDER, _MONTH] if day else [_FOLDER])]
        self.stored_schema = T.StructType([*schema.fields, *sequence, *folders])
        self._commits = f"{self.path}/commits"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def create_if_absent(self) -> "KeyedTable":
        """Create the empty table unless it exists; existing rows are kept."""
        self._publish_base([], [])
        return self

    def _committed(self) -> tuple[list[str], list[str], list[Piece]]:
        """Batches merged into the latest base, batches since then, and the pieces of both."""
        names = published(self.spark, self._commits)
        if not names:
            raise FileNotFoundError(f"no keyed table at {self.path}")
        bases = [n for n in names if n.startswith(_BASE)]
        base = json.loads(read_text(self.spark, f"{self._commits}/{bases[-1]}")) if bases else {"merged": [], "pieces": []}
        merged = set(base["merged"])
        new = [n for n in names if not n.startswith(_BASE) and n not in merged]
        return base["merged"], new, [*base["pieces"], *[[read_text(self.spark, f"{self._commits}/{n}"), None] for n in new]]

    def _publish_base(self, merged: list[str], pieces: list[Piece]) -> None:
        """Of several bases the one that merged most batches counts; what it lacks is read from its own files."""
        mark = f"-{uuid.uuid4().hex}" if merged else ""
        publish(self.spark, f"{self._commits}/{_BASE}{len(merged):012d}{mark}", json.dumps({"merged": merged, "pieces": pieces}))

    def _write(self, rows: DataFrame) -> str:
        """Write rows to a new folder, sorted by key so that a scan can skip other days, and return its name."""
        folder = uuid.uuid4().hex
        months = [_MONTH] if self.day else []
        rows.sortWithinPartitions(*months, *self.key).write.partitionBy(*months).parquet(f"{self.path}/rows/{_FOLDER}={folder}")
        return folder

    def _stored(self, pieces: list[Piece]) -> DataFrame:
        if not pieces:
            return self.spark.createDataFrame([], self.stored_schema)
        paths = [f"{self.path}/rows/{_FOLDER}={folder}" for folder, _ in pieces]
        stored = self.spark.read.schema(self.stored_schema).option("basePath", f"{self.path}/rows").parquet(*paths)
        for folder, months in pieces:
            if months is not None:
                stored = stored.where((F.col(_FOLDER) != folder) | _stored_month().isin(months))
        return stored

    def _latest(self, stored: DataFrame) -> DataFrame:
        fields = [*self.columns, *[f.name for f in self.sequence]]
        return latest_by_key(stored.select(*fields), self.key, [f.name for f in self.sequence])

    def read(self) -> DataFrame:
        """Current row of every key, with the table's declared columns."""
        return self._latest(self._stored(self._committed()[2])).select(*self.columns)

    def read_days(self, days: DataFrame) -> DataFrame:
        """Current rows of the days in ``days``.

        Only files of their months are opened, and the days are passed to the scan as literal values: as files are
        sorted by day, it skips the parts that hold others.
        """
        wanted = days.select(F.unix_micros(self.day).alias("at"), _month_of(self.day).alias("month")).where("at is not null").distinct().collect()
        on_days = F.col(self.day).isin([F.timestamp_micros(F.lit(row["at"])) for row in wanted])
        in_months = F.col(_MONTH).isin(sorted({row["month"] for row in wanted}))
        return self._latest(self._stored(self._committed()[2]).where(in_months & on_days)).select(*self.columns)

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Current rows of the keys in ``keys``, which may repeat; null keys have none."""
        stored = self.read_days(keys) if self.day else self.read()
        return stored.join(keys.select(*self.key).distinct(), self.key, "left_semi").select(*self.columns)

    def upsert(self, batch: DataFrame, name: str | None = None) -> None:
        """Write ``batch`` by key; within the batch and against stored rows the
        greatest sequence wins. Measures are narrowed to the declared types.

        A batch with a ``name`` is applied once: if that name is committed already, nothing happens.
        """
        commit = f"{self._commits}/batch-{name or uuid.uuid4().hex}"
        if name and path_exists(self.spark, commit):
            return
        fields = [*self.schema.fields, *self.sequence]
        latest = self._latest(batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields]))
        if self.day:
            latest = latest.withColumn(_MONTH, _month_of(self.day)).hint("rebalance", _MONTH)
        publish(self.spark, commit, self._write(latest))
        if len(self._committed()[1]) >= self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Merge the batches since the last base: months that lie in several folders are written anew, with one row a key."""
        merged, new, pieces = self._committed()
        all_months = {folder: self._months(folder) for folder, _ in pieces}
        months = {folder: set(all_months[folder] if own is None else own) for folder, own in pieces}
        holders = Counter(month for own in months.values() for month in own)
        scattered = {month for month, count in holders.items() if count > 1}
        kept = [[folder, None if own == set(all_months[folder]) else sorted(own)] for folder, found in months.items() if (own := found - scattered)]
        if scattered:
            rows = self._stored(pieces)
            if self.day:
                rows = rows.where(_stored_month().isin(sorted(scattered)))
            rows = self._latest(rows)
            by_month = [_MONTH] if self.day else []
            if self.day:
                rows = rows.withColumn(_MONTH, _month_of(self.day))
            kept.append([self._write(rows.repartitionByRange(*by_month, *self.key)), None])
        self._publish_base(merged + new, kept)

    def _months(self, folder: str) -> list[str]:
        """Months that a folder holds; a table without days has one, without a name."""
        path = f"{self.path}/rows/{_FOLDER}={folder}"
        return [name.partition("=")[2] for name in subfolders(self.spark, path)] if self.day else [""]


def prediction_table(spark: SparkSession, path: str, schema: T.StructType, sequence: list[T.StructField]) -> KeyedTable:
    """Keyed prediction table with the key (yyyymmdd, id)."""
    return KeyedTable(spark, path, schema, ["yyyymmdd", "id"], sequence, "yyyymmdd")


def metric_table(spark: SparkSession, path: str) -> KeyedTable:
    """Hold-out error per run minute, keyed by ``date``; later runs replace earlier ones."""
    schema = T.StructType([T.StructField("date", T.StringType()), T.StructField("rmse", T.FloatType())])
    return KeyedTable(spark, path, schema, ["date"], [T.StructField("run_id", T.LongType())])
