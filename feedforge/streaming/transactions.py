"""Streaming transaction ingestion and monitors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedforge.functions.json import DEAD_LETTER_MESSAGE, dead_letter_type
from feedforge.functions.times import wall_clock_as_instant
from feedforge.plans.transactions import (
    DEAD_LETTER_COLUMNS,
    DEFAULT_AS_OF,
    FACT_COLUMNS,
    parsed_rows,
    staged_from_parsed,
    stage_transaction_rows,
    transactions_fact,
)
from feedforge.session import new_run_dir
from feedforge.streaming.common import (
    feed_stream,
    keyed_update_sink,
    latest_batch_rows,
    read_batches,
    run_until_caught_up,
    table_stream_path,
    write_batch,
)

# Event-time allowance of the hourly window state: rows may arrive this late.
LATE_ALLOWANCE = "31 days"


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def instant_as_wall_clock(ts: Column) -> Column:
    """Inverse of ``wall_clock_as_instant``: the UTC digits of an instant as ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch())


class TransactionLoader:
    """foreachBatch handler writing the fact rows and dead letters of one micro-batch."""

    def __init__(self, out_dir: str, as_of: dt.date = DEFAULT_AS_OF):
        self.out_dir = out_dir.rstrip("/")
        self.as_of = as_of

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_rows(batch).persist()
        try:
            write_batch(transactions_fact(staged_from_parsed(parsed), self.as_of), f"{self.out_dir}/fact", batch_id)
            dlq = parsed.filter(~F.col("is_valid_json")).select(
                "transaction_id", "merchant_name", "transaction_data", "created_at",
                dead_letter_type(F.col("transaction_data"), F.col("is_valid_json")).alias("error_type"),
                F.lit(DEAD_LETTER_MESSAGE).alias("error_message"),
                F.current_timestamp().alias("_detected_at"),
            )
            write_batch(dlq, f"{self.out_dir}/dead_letters", batch_id)
        finally:
            parsed.unpersist()


def load_transactions(
    spark: SparkSession,
    source: str,
    out_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    max_files_per_trigger: int | None = None,
    dedup_allowance: str | None = None,
) -> None:
    """Validate, flatten and split arriving transaction files into fact and dead letters.

    Redelivered transaction ids are dropped by checkpointed de-duplication state, so an
    id already loaded in an earlier batch is not added again; nothing is dropped for
    lateness. ``dedup_allowance`` bounds that state by a watermark on the ingestion time
    (``created_at``), which redelivered copies share; it must cover the longest
    redelivery delay.
    """
    stream = feed_stream(spark, source, "txn_feed", max_files_per_trigger)
    if dedup_allowance is None:
        stream = stream.dropDuplicates(["transaction_id"])
    else:
        ingested = F.col("created_at").try_cast("timestamp_ntz")
        stream = (
            stream.withColumn("_ingested", wall_clock_as_instant(ingested))
            .withWatermark("_ingested", dedup_allowance)
            .dropDuplicatesWithinWatermark(["transaction_id"])
            .drop("_ingested")
        )
    writer = stream.writeStream.foreachBatch(TransactionLoader(out_dir, as_of))
    run_until_caught_up(writer, f"{out_dir}/_checkpoint")


def fact_schema(spark: SparkSession) -> T.StructType:
    empty = spark.createDataFrame([], "transaction_id string, merchant_name string, transaction_data string, created_at string")
    return transactions_fact(stage_transaction_rows(empty)).schema


def loaded_fact(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/fact", fact_schema(spark)).select(*FACT_COLUMNS)


def loaded_dead_letters(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in DEAD_LETTER_COLUMNS]
        + [T.StructField("_detected_at", T.TimestampType())]
    )
    return read_batches(spark, f"{out_dir}/dead_letters", schema).select(*DEAD_LETTER_COLUMNS)


def transaction_stream_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Streaming ingestion of the transaction feed; returns the fact sink."""
    base = out_dir or new_run_dir(spark, "transaction_stream_load")
    load_transactions(spark, table_stream_path(root, "txn_feed"), base)
    return loaded_fact(spark, base)


def hourly_counts(stream: DataFrame, allowance: str = LATE_ALLOWANCE) -> DataFrame:
    """Valid transactions per (hour window, category), counting each id once.

    The watermark bounds both the de-duplication state and the window state.
    """
    staged = stage_transaction_rows(stream).withColumn("_event", wall_clock_as_instant(F.col("transaction_timestamp")))
    # Invalid documents have no event time either. Tested before the watermark, the time would be extracted for the
    # test as well as for the result, and the document parsed each time.
    timed = staged.withWatermark("_event", allowance).filter(F.col("_event").isNotNull())
    deduped = timed.dropDuplicatesWithinWatermark(["transaction_id"])
    return deduped.groupBy(F.window("_event", "1 hour").alias("w"), "merchant_category").agg(
        F.count("*").alias("transaction_count"), F.sum("transaction_amount").alias("total_amount")
    ).select(
        instant_as_wall_clock(F.col("w.start")).alias("window_start"),
        "merchant_category",
        "transaction_count",
        "total_amount",
    )


def stream_hourly_transaction_counts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    base = out_dir or new_run_dir(spark, "stream_hourly_transaction_counts")
    agg = hourly_counts(feed_stream(spark, table_stream_path(root, "txn_feed"), "txn_feed"))
    writer = agg.writeStream.outputMode("update").foreachBatch(keyed_update_sink(f"{base}/updates"))
    run_until_caught_up(writer, f"{base}/_checkpoint")
    return latest_batch_rows(spark, f"{base}/updates", agg.schema, ["window_start", "merchant_category"])


def dead_letter_counts(stream: DataFrame) -> DataFrame:
    """Distinct dead-lettered rows per ingestion hour and error type."""
    parsed = parsed_rows(stream.dropDuplicates(stream.columns)).filter(~F.col("is_valid_json"))
    created = F.col("created_at").try_cast("timestamp_ntz")
    # Truncated field by field: date_trunc would pass through the session time zone.
    hour = F.make_timestamp_ntz(
        F.year(created), F.month(created), F.dayofmonth(created), F.hour(created), F.lit(0), F.lit(0)
    )
    return parsed.select(
        hour.alias("hour_start"), dead_letter_type(F.col("transaction_data"), F.col("is_valid_json")).alias("error_type")
    ).groupBy("hour_start", "error_type").agg(F.count("*").alias("dead_letters"))


def stream_dead_letter_counts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    base = out_dir or new_run_dir(spark, "stream_dead_letter_counts")
    agg = dead_letter_counts(feed_stream(spark, table_stream_path(root, "txn_feed"), "txn_feed"))
    writer = agg.writeStream.outputMode("update").foreachBatch(keyed_update_sink(f"{base}/updates"))
    run_until_caught_up(writer, f"{base}/_checkpoint")
    return latest_batch_rows(spark, f"{base}/updates", agg.schema, ["hour_start", "error_type"])


def merchant_running_totals(stream: DataFrame) -> DataFrame:
    """Per merchant: count, revenue and latest ingestion time of valid, distinct transactions."""
    staged = stage_transaction_rows(stream.dropDuplicates(["transaction_id"])).filter(F.col("is_valid_json"))
    return staged.groupBy("merchant_id").agg(
        F.count("*").alias("transaction_count"),
        F.sum("transaction_amount").alias("revenue"),
        F.max("created_at").alias("last_created_at"),
    )


def stream_merchant_running_totals(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    base = out_dir or new_run_dir(spark, "stream_merchant_running_totals")
    agg = merchant_running_totals(feed_stream(spark, table_stream_path(root, "txn_feed"), "txn_feed"))
    writer = agg.writeStream.outputMode("update").foreachBatch(keyed_update_sink(f"{base}/updates"))
    run_until_caught_up(writer, f"{base}/_checkpoint")
    return latest_batch_rows(spark, f"{base}/updates", agg.schema, ["merchant_id"])
