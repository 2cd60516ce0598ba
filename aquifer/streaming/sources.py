"""Streaming sources: a topic through Spark's Kafka source, or files with the same columns."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


#: Files and Kafka messages that one batch of a stream reads at most, so that a backlog can't fill the cluster.
FILES_PER_BATCH = 1000
MESSAGES_PER_BATCH = 50_000_000


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the files of a table folder with a declared schema, the oldest first.

    A single file is streamed through its folder with a file-name filter, since
    the file source watches folders.
    """
    reader = spark.readStream.schema(schema).format(fmt).option("maxFilesPerTrigger", files_per_batch)
    if _is_file(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                 messages_per_batch: int = MESSAGES_PER_BATCH) -> DataFrame:
    """Stream a Kafka topic (needs the Kafka connector on the classpath).

    Yields key, value, topic, partition, offset and timestamp, the columns the
    decoding functions expect.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("maxOffsetsPerTrigger", messages_per_batch)
        .load()
    )


def publish_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Write a frame of ``key`` and ``value`` columns to a Kafka topic (needs the
    Kafka connector on the classpath)."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
