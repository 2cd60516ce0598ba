"""Copies in an external store hold what the keyed tables hold."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq

from aquifer.plans import hourly
from aquifer.sources.external import connector_mirror
from aquifer.streaming import jobs
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_root


def test_store_follows_the_stream_when_messages_come_in_any_order(spark, scratch_dir):
    """Newer messages come first, so a later batch holds older readings of known keys."""
    tables = os.path.join(scratch_dir, "tables")
    os.makedirs(topic := os.path.join(tables, "weather_messages.parquet"))
    shutil.copy(os.path.join(data_root(), "sf0.001", "water_hours.parquet"), tables)
    messages = pq.read_table(os.path.join(data_root(), "sf0.001", "weather_messages.parquet")).sort_by([("timestamp", "descending")])
    third = -(-messages.num_rows // 3)
    for k in range(3):
        pq.write_table(messages.slice(k * third, third), os.path.join(topic, f"part-{k}.parquet"))
        os.utime(os.path.join(topic, f"part-{k}.parquet"), (1000 + k, 1000 + k))
    store, batches = {}, []

    def write(table, rows):
        assert table == "streaming"
        batches.append(rows.collect())
        store.update({(r.yyyymmdd, r.id): r for r in batches[-1]})

    kept = hourly.after_training(
        lambda *where: jobs.stream_forecast(*where, files_per_batch=1, mirror=write), spark, tables
    ).collect()
    assert len(batches) == 3
    assert store == {(r.yyyymmdd, r.id): r for r in kept}


def test_batch_forecast_fills_the_store_through_a_connector(spark, scratch_dir):
    tables = os.path.join(data_root(), "sf0.001")
    mirror = connector_mirror("parquet", "path", f"{scratch_dir}/store_", compression="zstd")
    forecasts = hourly.batch_forecast(spark, tables, mirror=mirror)
    stored = spark.read.parquet(f"{scratch_dir}/store_testpredictions").select(forecasts.columns)
    assert_same_rows(rows_of(stored), rows_of(forecasts.dropDuplicates(["yyyymmdd", "id"])))
    assert spark.read.parquet(f"{scratch_dir}/store_rmse").count() == 1
