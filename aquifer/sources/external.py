"""Copies of keyed tables in a database that Spark reaches through a connector.

Reports and web services often read predictions from a key-value or SQL store. Jobs
that keep a keyed table can pass the current row of every key that a batch changed to
a :data:`Mirror`. As these rows come from the keyed table, the store ends up with the
same content whether messages arrive late, twice or after a restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

#: Takes the name of a table and the rows to write to it by key.
Mirror = Callable[[str, DataFrame], None]


def connector_mirror(connector: str, table_option: str = "table", prefix: str = "", **options: str) -> Mirror:
    """Write to a store in which a row replaces the one with the same key.

    ``connector`` is the name of the Spark data source, ``table_option`` its option for the table, whose value is
    ``prefix`` and the table's name, and ``options`` are passed on as they are. The table has to exist and have the
    keyed table's key, for example (yyyymmdd, id)::

        mirror = connector_mirror("org.apache.spark.sql.cassandra", keyspace="forecasts")
        stream_forecast(spark, tables_dir, mirror=mirror)
    """

    def write(table: str, rows: DataFrame) -> None:
        rows.write.format(connector).mode("append").options(**options).option(table_option, prefix + table).save()

    return write
