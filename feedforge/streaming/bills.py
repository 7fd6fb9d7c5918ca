"""Streaming bill loads: contract per micro-batch, merged into the current-bills table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedforge.plans.bills import (
    CURRENT_BILL_COLUMNS,
    accepted_rows,
    current_bills,
    reject_rows,
)
from feedforge.session import new_run_dir
from feedforge.sources.feeds import FEED_SCHEMAS
from feedforge.streaming.common import (
    committed_batches,
    feed_stream,
    read_batches,
    run_until_caught_up,
    table_stream_path,
    write_batch,
)


class BillLoader:
    """foreachBatch handler: contract, quarantine, and a merged snapshot every ``merge_every`` batches.

    Per batch it writes the accepted rows (``changes``) and the others (``rejects``), so its
    cost follows the batch and not the table. Every ``merge_every``-th batch also merges the last
    snapshot and the changes since then into a new one (``current``). A replayed batch
    counts once. No watermark: late bills are never dropped.
    """

    def __init__(self, out_dir: str, merge_every: int = 20):
        self.out_dir = out_dir.rstrip("/")
        self.merge_every = merge_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(accepted_rows(batch).select(*CURRENT_BILL_COLUMNS), f"{self.out_dir}/changes", batch_id)
            write_batch(reject_rows(batch), f"{self.out_dir}/rejects", batch_id)
        finally:
            batch.unpersist()
        if (batch_id + 1) % self.merge_every == 0:
            write_batch(merged_bills(batch.sparkSession, self.out_dir, batch_id), f"{self.out_dir}/current", batch_id)


def merged_bills(spark: SparkSession, out_dir: str, last_batch: int) -> DataFrame:
    """Current bills after ``last_batch``: the newest snapshot before it under the changes since then."""
    snapshots = {i: path for i, path in committed_batches(spark, f"{out_dir}/current").items() if i < last_batch}
    merged = max(snapshots, default=-1)
    changes = [path for i, path in committed_batches(spark, f"{out_dir}/changes").items() if merged < i <= last_batch]
    return current_bills(spark.read.parquet(*[*snapshots.values()][-1:], *changes))


def current_bill_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest valid version of every bill loaded so far."""
    loaded = committed_batches(spark, f"{out_dir}/changes")
    if not loaded:
        raise FileNotFoundError(f"no committed batch under {out_dir}/changes")
    return merged_bills(spark, out_dir, max(loaded))


def rejected_bill_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """All quarantined rows; a row redelivered in several batches appears once."""
    sample = reject_rows(spark.createDataFrame([], FEED_SCHEMAS["bill_feed"]))
    return read_batches(spark, f"{out_dir}/rejects", sample.schema).drop("batch_id").distinct()


def load_bills(
    spark: SparkSession,
    source: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process the bill files under ``source`` not yet recorded in the checkpoint."""
    stream = feed_stream(spark, source, "bill_feed", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(BillLoader(out_dir))
    run_until_caught_up(writer, f"{out_dir}/_checkpoint")


def incremental_bill_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Streams the bill extract through the contract; returns the current-bills table."""
    base = out_dir or new_run_dir(spark, "incremental_bill_load")
    load_bills(spark, table_stream_path(root, "bill_feed"), base)
    return current_bill_table(spark, base)


def dedup_bill_rows(stream: DataFrame, allowance: str | None = None) -> DataFrame:
    """Drops redelivered rows (all columns equal, NULLs equal); versions stay.

    Without ``allowance`` the checkpointed de-duplication state is kept for good, so a
    copy arriving in any later batch is still recognised. With an allowance (for example
    ``"30 days"``) the state is bounded by an ``extracted_at`` watermark; it must cover
    the longest gap between a row and its redelivery, or late copies pass through.
    """
    if allowance is None:
        return stream.dropDuplicates(stream.columns)
    return stream.withWatermark("extracted_at", allowance).dropDuplicatesWithinWatermark(stream.columns)


def stream_dedup_bills(
    spark: SparkSession, root: str, out_dir: str | None = None, allowance: str | None = None
) -> DataFrame:
    """Streaming removal of redelivered bill rows into an exactly-once file sink."""
    base = out_dir or new_run_dir(spark, "stream_dedup_bills")
    stream = feed_stream(spark, table_stream_path(root, "bill_feed"), "bill_feed")
    writer = dedup_bill_rows(stream, allowance).writeStream.format("parquet").option("path", f"{base}/rows").outputMode("append")
    run_until_caught_up(writer, f"{base}/_checkpoint")
    return spark.read.schema(FEED_SCHEMAS["bill_feed"]).parquet(f"{base}/rows")
