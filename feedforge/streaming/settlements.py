"""Pairs a bill's pending version with its payment while extracts arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.plans.bills import accepted_rows
from feedforge.session import new_run_dir
from feedforge.streaming.common import feed_stream, run_until_caught_up, table_stream_path

PAIR = "bill_id bigint, pending_at timestamp, paid_at timestamp"


def settlement_pairs(pending: DataFrame, paid: DataFrame, lateness: str | None = None, longest_wait: str | None = None) -> DataFrame:
    """Every pending version with every payment of the same bill at or after it, from two streams of valid bill versions.

    By default versions wait for their partner for good, so a pair is found in whatever order its sides arrive.
    With ``lateness`` (how much later than newer rows a version may arrive) and ``longest_wait`` (from pending to
    paid), both intervals such as ``"90 days"``, versions that can have no partner any more are dropped from the state.
    """
    sides = []
    for stream, status in ((pending, "pending"), (paid, "paid")):
        side = stream.filter(F.col("payment_status") == status).select(F.col("bill_id").alias(f"{status}_bill"), F.col("extracted_at").alias(f"{status}_at"))
        sides.append(side.withWatermark(f"{status}_at", lateness) if lateness else side)
    same = "pending_bill = paid_bill AND paid_at >= pending_at"
    if longest_wait:
        same += f" AND paid_at <= pending_at + INTERVAL {longest_wait}"
    return sides[0].join(sides[1], F.expr(same)).select(F.col("pending_bill").alias("bill_id"), "pending_at", "paid_at")


def stream_settlements(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Pair the versions in the bill files under ``source`` that the checkpoint has not seen with all others."""
    streams = [accepted_rows(feed_stream(spark, source, "bill_feed", max_files_per_trigger)) for _ in range(2)]
    writer = settlement_pairs(*streams).writeStream.format("parquet").option("path", f"{out_dir}/pairs").outputMode("append")
    run_until_caught_up(writer, f"{out_dir}/_checkpoint")


def settlements(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per settled bill: its first pending version, the first payment from then on, and the hours between."""
    pairs = spark.read.schema(PAIR).parquet(f"{out_dir}/pairs")
    first = pairs.groupBy("bill_id").agg(F.min(F.struct("pending_at", "paid_at")).alias("first")).select("bill_id", "first.*")
    hours = (F.unix_micros("paid_at") - F.unix_micros("pending_at")) / 3_600_000_000
    return first.withColumn("hours_to_pay", hours)


def stream_bill_settlements(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream the bill extract into settlement pairs; return the settled bills."""
    base = out_dir or new_run_dir(spark, "stream_bill_settlements")
    stream_settlements(spark, table_stream_path(root, "bill_feed"), base)
    return settlements(spark, base)
