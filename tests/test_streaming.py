"""Streaming loads equal their batch definitions across batches, restarts and replays."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from feedforge.plans import bills, transactions
from feedforge.sources.feeds import FEED_SCHEMAS, read_feed
from feedforge.streaming import bills as bill_streams
from feedforge.streaming import settlements
from feedforge.streaming import transactions as txn_streams
from feedforge.streaming.common import committed_batches, feed_stream, keyed_update_sink, latest_batch_rows, run_until_caught_up
from tests.bags import bag


def land_in_parts(df, landing, parts, start=0):
    """Write ``df`` as ``parts`` files in ``landing``, one file per part, named in order."""
    bucket = F.abs(F.hash(*df.columns)) % parts
    for i in range(parts):
        df.filter(bucket == i).coalesce(1).write.mode("overwrite").parquet(f"{landing}/part{start + i:03d}")


def test_incremental_bill_load_survives_restart_and_replay(spark, odd, scratch_dir):
    raw = read_feed(spark, odd, "bill_feed")
    landing = f"{scratch_dir}/landing"
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    land_in_parts(first, landing, 3)
    out = f"{scratch_dir}/out"
    bill_streams.load_bills(spark, f"{landing}/*", out, max_files_per_trigger=1)
    # a restart later picks up new files, including a redelivered copy of earlier rows
    land_in_parts(second, landing, 3, start=3)
    first.coalesce(1).write.mode("overwrite").parquet(f"{landing}/part900")
    bill_streams.load_bills(spark, f"{landing}/*", out, max_files_per_trigger=2)
    current = bill_streams.current_bill_table(spark, out)
    expected = bills.current_bills(bills.accepted_rows(raw).select(*bills.CURRENT_BILL_COLUMNS))
    assert bag(current) == bag(expected)
    rejects = bill_streams.rejected_bill_table(spark, out)
    assert bag(rejects) == bag(bills.reject_rows(raw))


def test_replayed_batch_rewrites_same_folders(spark, sf0001, scratch_dir):
    raw = read_feed(spark, sf0001, "bill_feed")
    loader = bill_streams.BillLoader(scratch_dir)
    loader(raw, 0)
    loader(raw, 0)
    loader(raw, 1)
    current = bill_streams.current_bill_table(spark, scratch_dir)
    expected = bills.current_bills(bills.accepted_rows(raw).select(*bills.CURRENT_BILL_COLUMNS))
    assert bag(current) == bag(expected)


def test_bill_loads_write_their_changes_and_merge_at_times(spark, sf0001, scratch_dir):
    raw = read_feed(spark, sf0001, "bill_feed")
    part = F.pmod(F.hash(*raw.columns), F.lit(5))
    loader = bill_streams.BillLoader(scratch_dir, merge_every=2)
    for batch_id in (0, 1, 1, 2, 3, 2, 3, 4):  # some batches are replayed
        loader(raw.filter(part == batch_id), batch_id)
    assert list(committed_batches(spark, f"{scratch_dir}/current")) == [1, 3]
    expected = bills.current_bills(bills.accepted_rows(raw).select(*bills.CURRENT_BILL_COLUMNS))
    assert bag(bill_streams.current_bill_table(spark, scratch_dir)) == bag(expected)


def test_hourly_counts_take_late_rows_within_the_allowance(spark, scratch_dir):
    # Made-up sales: one per file, each file a batch of its own.
    times = ["2024-03-01T10:05:00", "2024-02-20T08:30:00", "2024-03-01T10:50:00", "2024-01-02T09:00:00", "2024-03-01T10:05:00"]
    for i, time in enumerate(times):
        document = json.dumps({"merchant": {"category": "food"}, "transaction": {"amount": {"value": 2.5}, "timestamp": time}})
        row = (f"t{i % 4}", "Shop", document, "2024-03-02 00:00:00")
        spark.createDataFrame([row], FEED_SCHEMAS["txn_feed"]).coalesce(1).write.parquet(f"{scratch_dir}/in/{i}")
    counts = txn_streams.hourly_counts(feed_stream(spark, f"{scratch_dir}/in/*", "txn_feed", max_files_per_trigger=1))
    writer = counts.writeStream.outputMode("update").foreachBatch(keyed_update_sink(f"{scratch_dir}/out"))
    run_until_caught_up(writer, f"{scratch_dir}/checkpoint")
    rows = latest_batch_rows(spark, f"{scratch_dir}/out", counts.schema, ["window_start", "merchant_category"]).collect()
    # The sale of January comes too late, and the last one is a copy of the first. Windows are in local time, UTC+3.
    assert {(r["window_start"], r["transaction_count"], r["total_amount"]) for r in rows} == {
        (dt.datetime(2024, 3, 1, 13), 2, 5.0),
        (dt.datetime(2024, 2, 20, 11), 1, 2.5),
    }


def test_hourly_counts_parse_documents_once_and_skip_rows_without_time(spark, scratch_dir, capsys):
    # Made-up sales: one with a time, and others with no document, a damaged one, and one without a readable time.
    timed = json.dumps({"merchant": {"category": "food"}, "transaction": {"amount": {"value": 2.5}, "timestamp": "2024-03-01T10:05:00"}})
    documents = [None, "{damaged", json.dumps({"transaction": {"timestamp": "soon"}}), timed, json.dumps({"merchant": {}}), timed]
    for i, document in enumerate(documents):
        row = (f"t{i % 5}", "Shop", document, "2024-03-02 00:00:00")
        spark.createDataFrame([row], FEED_SCHEMAS["txn_feed"]).coalesce(1).write.parquet(f"{scratch_dir}/in/{i}")
    counts = txn_streams.hourly_counts(feed_stream(spark, f"{scratch_dir}/in/*", "txn_feed", max_files_per_trigger=2))
    capsys.readouterr()
    counts.explain()
    filters = [line for line in capsys.readouterr().out.splitlines() if " Filter " in line]
    assert filters and not any("variant" in line.lower() for line in filters)
    writer = counts.writeStream.outputMode("update").foreachBatch(keyed_update_sink(f"{scratch_dir}/out"))
    run_until_caught_up(writer, f"{scratch_dir}/checkpoint")
    rows = latest_batch_rows(spark, f"{scratch_dir}/out", counts.schema, ["window_start", "merchant_category"]).collect()
    # The last sale has the id of the first, which had no document and so was not counted.
    assert [tuple(r) for r in rows] == [(dt.datetime(2024, 3, 1, 13), "food", 2, 5.0)]


def test_transaction_stream_load_equals_batch(spark, odd, scratch_dir):
    raw = read_feed(spark, odd, "txn_feed")
    landing = f"{scratch_dir}/landing"
    land_in_parts(raw, landing, 3)
    raw.limit(50).coalesce(1).write.mode("overwrite").parquet(f"{landing}/part900")
    out = f"{scratch_dir}/out"
    txn_streams.load_transactions(spark, f"{landing}/*", out, max_files_per_trigger=1)
    fact = txn_streams.loaded_fact(spark, out)
    expected = transactions.fact_transactions(spark, odd)
    assert bag(fact) == bag(expected)
    dlq = txn_streams.loaded_dead_letters(spark, out)
    assert bag(dlq) == bag(transactions.dead_letter_rows(raw))


def test_stream_aggregates_equal_batch(spark, odd, scratch_dir):
    fact = transactions.fact_transactions(spark, odd)
    hourly = txn_streams.stream_hourly_transaction_counts(spark, odd, out_dir=f"{scratch_dir}/h")
    expected = (
        fact.filter(F.col("transaction_timestamp").isNotNull())
        .groupBy(
            F.make_timestamp_ntz(
                F.year("transaction_timestamp"), F.month("transaction_timestamp"), F.dayofmonth("transaction_timestamp"),
                F.hour("transaction_timestamp"), F.lit(0), F.lit(0),
            ).alias("window_start"),
            "merchant_category",
        )
        .agg(F.count("*").alias("transaction_count"), F.sum("transaction_amount").alias("total_amount"))
    )
    def rounded(df):
        from collections import Counter

        return Counter((r[0], r[1], r[2], None if r[3] is None else round(r[3], 6)) for r in df.collect())
    assert rounded(hourly) == rounded(expected)
    totals = txn_streams.stream_merchant_running_totals(spark, odd, out_dir=f"{scratch_dir}/m")
    staged = transactions.stage_transaction_rows(transactions.raw_transactions(spark, odd).distinct()).filter("is_valid_json")
    exp_totals = staged.groupBy("merchant_id").agg(
        F.count("*").alias("transaction_count"), F.sum("transaction_amount").alias("revenue"), F.max("created_at").alias("last_created_at")
    )
    assert rounded(totals.select("merchant_id", "transaction_count", "last_created_at", "revenue")) == rounded(
        exp_totals.select("merchant_id", "transaction_count", "last_created_at", "revenue")
    )


def test_stream_dedup_and_dead_letter_counts(spark, odd, scratch_dir):
    raw = read_feed(spark, odd, "bill_feed")
    deduped = bill_streams.stream_dedup_bills(spark, odd, out_dir=f"{scratch_dir}/d")
    assert bag(deduped) == bag(raw.distinct())
    counts = txn_streams.stream_dead_letter_counts(spark, odd, out_dir=f"{scratch_dir}/c")
    dlq = transactions.dead_letter_rows(transactions.raw_transactions(spark, odd))
    assert counts.agg(F.sum("dead_letters")).first()[0] == dlq.count()


def test_bounded_dedup_state_gives_the_same_rows(spark, sf0001, scratch_dir):
    raw = read_feed(spark, sf0001, "bill_feed")
    bounded = bill_streams.stream_dedup_bills(spark, sf0001, out_dir=f"{scratch_dir}/b", allowance="3650 days")
    assert bag(bounded) == bag(raw.distinct())
    out = f"{scratch_dir}/t"
    from feedforge.streaming.common import table_stream_path

    txn_streams.load_transactions(spark, table_stream_path(sf0001, "txn_feed"), out, dedup_allowance="3650 days")
    assert bag(txn_streams.loaded_fact(spark, out)) == bag(transactions.fact_transactions(spark, sf0001))


def test_settlements_equal_the_batch_result(spark, odd, scratch_dir):
    raw = read_feed(spark, odd, "bill_feed")
    versions = bills.accepted_rows(raw).select("bill_id", "payment_status", "extracted_at").collect()
    pending = {}
    for r in versions:
        if r[1] == "pending":
            pending[r[0]] = min(r[2], pending.get(r[0], r[2]))
    want = {}
    for r in versions:
        if r[1] == "paid" and r[0] in pending and r[2] >= pending[r[0]]:
            want[r[0]] = min(r[2], want.get(r[0], r[2]))
    first, second = raw.randomSplit([0.5, 0.5], seed=5)
    land_in_parts(first, f"{scratch_dir}/landing", 2)
    settlements.stream_settlements(spark, f"{scratch_dir}/landing/*", f"{scratch_dir}/out", max_files_per_trigger=1)
    land_in_parts(second.unionAll(first.limit(50)), f"{scratch_dir}/landing", 2, start=2)
    settlements.stream_settlements(spark, f"{scratch_dir}/landing/*", f"{scratch_dir}/out")
    got = settlements.settlements(spark, f"{scratch_dir}/out").collect()
    assert len(got) == len(want) > 0
    assert {r[0]: tuple(r)[1:3] for r in got} == {bill: (pending[bill], paid) for bill, paid in want.items()}
    assert all(r["hours_to_pay"] == (r["paid_at"] - r["pending_at"]).total_seconds() / 3600 for r in got)
