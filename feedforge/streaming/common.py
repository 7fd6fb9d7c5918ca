"""Stream sources, batch-id keyed sinks and their readers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedforge.sources.feeds import FEED_SCHEMAS
from feedforge.sources.store import current_version, publish


def table_stream_path(root: str, name: str) -> str:
    """Glob naming exactly one table file, usable as a file-stream source."""
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def feed_stream(
    spark: SparkSession, source: str, feed: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of the files under ``source`` (a folder or glob) with the feed's declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMAS[feed])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as needed, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch as a new version of its folder.

    Readers take the newest version, so a replayed batch counts once and nothing is deleted.
    """
    publish(df, f"{path.rstrip('/')}/batch_id={batch_id}")


def committed_batches(spark: SparkSession, path: str) -> dict[int, str]:
    """Folder of the newest committed version of every batch under ``path``, by ascending batch id."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    names = [status.getPath().getName() for status in fs.listStatus(root) if status.isDirectory()]
    ids = sorted(int(name.split("=", 1)[1]) for name in names if name.startswith("batch_id="))
    versions = {i: current_version(spark, f"{path.rstrip('/')}/batch_id={i}") for i in ids}
    return {i: version for i, version in versions.items() if version}


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All committed batches as one table with a ``batch_id`` column."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.IntegerType())])
    folders = committed_batches(spark, path).values()
    if not folders:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", path).parquet(*folders).select(*full.names)


def latest_batch_rows(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Final state of an update-mode aggregation: each key's row from its latest batch."""
    rows = read_batches(spark, path, schema)
    cols = [f.name for f in schema.fields]
    return (
        rows.groupBy(*keys)
        .agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r"))
        .select(*[F.col(f"_r.{c}").alias(c) for c in cols])
    )


def keyed_update_sink(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function storing each batch's updated rows in its own folder."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    return sink

