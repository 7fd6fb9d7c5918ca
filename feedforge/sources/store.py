"""Versioned Parquet tables: each write is a new folder, readers only see committed ones.

A full rebuild writes ``<table>/v=<stamp>-<id>/``. The Parquet committer writes
``_SUCCESS`` only when the job commits, so a reader that picks the newest version with
that marker never sees a partial table, and an overwrite never touches the version
readers are using.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def version_name() -> str:
    """``v=<nanoseconds since the epoch, fixed width>-<random>``: names sort by write time."""
    return f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(
    df: DataFrame,
    table_path: str,
    partition_by: tuple[str, ...] = (),
) -> str:
    """Write ``df`` as a new committed version of the table; return the version folder."""
    return _write(df, table_path, partition_by, visible=True)


def stage(df: DataFrame, table_path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a version that readers of the table don't see before it is released; return its folder."""
    return _write(df, table_path, partition_by, visible=False)


def release(spark: SparkSession, version: str) -> None:
    """Let readers see a staged version."""
    fs, marker = _fs(spark, f"{version}/_SUCCESS")
    fs.create(marker, True).close()


def _write(df: DataFrame, table_path: str, partition_by: tuple[str, ...], visible: bool) -> str:
    target = f"{table_path.rstrip('/')}/{version_name()}"
    writer = df.write.mode("errorifexists").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", str(visible).lower())
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def publish_together(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> str:
    """Write small ``tables`` as subfolders of one new version; readers see all of them or none."""
    target = f"{path.rstrip('/')}/{version_name()}"
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{target}/{name}")
    release(spark, target)
    return target


def current_version(spark: SparkSession, table_path: str) -> str | None:
    """Newest committed version folder of a table, or None."""
    if not path_exists(spark, table_path):
        return None
    fs, jpath = _fs(spark, table_path)
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name)
    if not names:
        return None
    return f"{table_path.rstrip('/')}/{max(names)}"


def read_published(spark: SparkSession, table_path: str, schema=None) -> DataFrame:
    """Read the newest committed version of a table (with ``schema`` when it may be empty)."""
    version = current_version(spark, table_path)
    if version is None:
        raise FileNotFoundError(f"no committed version under {table_path}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version)
