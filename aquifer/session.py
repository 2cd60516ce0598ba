"""Session helpers: the shared working folder and file-system access.

Jobs keep their datasets, models, keyed tables and streaming checkpoints under
the folder that the cluster names in ``spark.checkpoint.dir``, because that
folder is visible to every executor and survives the loss of any of them.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

_APP_FOLDER = "aquifer"
# Version of the artefact layout; a new layout never reads state left by an older one.
LAYOUT_VERSION = "v3"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared working folder of this session.

    Reads ``spark.checkpoint.dir``. An unset value is an error, because a
    folder of this machine would not be visible to the executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
    )


def dataset_tag(source: str) -> str:
    """Short stable tag of an input location, so two inputs never share state."""
    norm = source.rstrip("/")
    return os.path.basename(norm).replace(".", "_") + "-" + hashlib.sha1(norm.encode()).hexdigest()[:10]


def work_path(spark: SparkSession, source: str, *parts: str) -> str:
    """Path of a job artefact (dataset, table, rejects) for one input location."""
    return "/".join([shared_dir(spark), _APP_FOLDER, LAYOUT_VERSION, dataset_tag(source), *parts])


def run_path(spark: SparkSession, source: str, *parts: str) -> str:
    """A new path at every call, for data that the result of one run still reads."""
    return work_path(spark, source, "runs", uuid.uuid4().hex, *parts)


def state_path(spark: SparkSession, source: str, table: str, *parts: str, growing: bool = False) -> str:
    """Path of state derived from one table: it changes when the table's files are replaced.

    A model or table made from other input is therefore never picked up again.
    With ``growing`` only the oldest file counts, so that a stream whose table
    gains files goes on from its checkpoint.
    """
    return work_path(spark, source, "state", _input_mark(spark, table_path(source, table), growing), *parts)


def _input_mark(spark: SparkSession, path: str, oldest_only: bool) -> str:
    """Short hash of the names, sizes and modification times of the files under ``path``."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return "none"
    listed, files = fs.listFiles(jpath, True), []
    while listed.hasNext():
        status = listed.next()
        files.append((status.getModificationTime(), status.getPath().getName(), status.getLen()))
    files.sort()
    return hashlib.sha1(repr(files[:1] if oldest_only else files).encode()).hexdigest()[:12]


def stage(df: DataFrame, label: str, small_parts: bool = False) -> DataFrame:
    """Write ``df`` once to a new folder of the shared working folder and read it back.

    The copy cuts the lineage and outlives lost executors. Every call has a
    folder of its own, so a later run never changes what an earlier result reads.
    With ``small_parts`` a task reads about a million rows, for jobs that hold them in memory.
    """
    spark = df.sparkSession
    path = "/".join([shared_dir(spark), _APP_FOLDER, "runs", uuid.uuid4().hex, label])
    writer = df.write
    if small_parts:
        writer = writer.option("maxRecordsPerFile", 1_000_000)
        # A session of its own, so that the setting reaches no other read.
        spark = spark.newSession()
        spark.conf.set("spark.sql.files.maxPartitionBytes", "16m")
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def publish(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file in one step: readers see all of it or no file. False if it existed before."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        return False
    folder, name = posixpath.split(path)
    unfinished = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_{uuid.uuid4().hex}-{name}")
    stream = fs.create(unfinished)
    stream.write(bytearray(text.encode()))
    stream.close()
    if fs.rename(unfinished, jpath):
        return True
    fs.delete(unfinished, False)
    return False


def published(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files that :func:`publish` created in ``folder``, in order."""
    fs, jpath = _fs(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(jpath)] if fs.exists(jpath) else []
    return sorted(name for name in names if name[0] not in "_.")


def read_text(spark: SparkSession, path: str) -> str:
    """Content of a small text file."""
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``."""
    fs, jpath = _fs(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath) if status.isDirectory())


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in a folder of parquet tables."""
    return f"{base.rstrip('/')}/{name}.parquet"
