"""The bill contract, latest-version upserts and the bills fact."""

from __future__ import annotations

from tests.bags import bag

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedforge.operators.quality import QualityCheckFailed
from feedforge.operators.upsert import upsert_latest
from feedforge.plans import bills
from feedforge.sources.feeds import FEED_SCHEMAS
from feedforge.sources.store import path_exists, read_published


def raw_rows(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMAS["bill_feed"])


EXTRACTED = dt.datetime(2024, 1, 5, 0, 0, 0)

# made-up bill extract rows, one planted fault each
CASES = [
    ("100", "REF-1", "C000000002", "2024-01-02 10:00:00", "100.00", "15.00", "115.00", " sar ", "PAID", "2024-01-01 09:00:00", EXTRACTED),
    ("abc", "REF-2", "C000000002", "2024-01-02", "10", "1.5", "11.5", "USD", "paid", "2024-01-01", EXTRACTED),
    ("101", "000123", "C000000003", "2024-01-02T10:00:00+03:00", "abc", "0", "0", "EUR", "failed", "2024-01-01 00:00:00", EXTRACTED),
    ("102", "REF-3", "C000000004", "0000-00-00", "0", "0", None, None, None, "null", EXTRACTED),
    ("103", "null", "C000000005", "2024-01-02T10:00:00Z", "0", "0", "0", "GBP", "cancelled", "", EXTRACTED),
]


def test_contract_types_and_reasons(spark):
    rows = bills.stage_bill_rows(raw_rows(spark, CASES)).collect()
    assert [r.reject_reasons for r in rows] == [[], ["bill_id"], ["amount"], ["payment_date"], ["reference_no"]]
    assert [r.is_valid_record for r in rows] == [True, False, False, False, False]
    first = rows[0]
    assert first.bill_id == 100 and first.currency_code == "SAR" and first.payment_status == "paid"
    assert first.payment_date == dt.datetime(2024, 1, 2, 13, 0) and first.created_at == dt.datetime(2024, 1, 1, 12, 0)
    assert rows[2].billing_system_reference_no == "000123" and rows[2].payment_date == dt.datetime(2024, 1, 2, 10, 0)
    assert rows[1].payment_date == dt.datetime(2024, 1, 2, 0, 0)
    assert rows[3].total_amount is None and rows[3].created_at is None


def test_zero_amount_gives_null_vat_rate(spark):
    row = bills.stage_bill_rows(raw_rows(spark, [CASES[0][:4] + ("0", "0", "0") + CASES[0][7:]]))
    fact = bills.bills_fact(bills.current_bills(row.drop("is_valid_record", "reject_reasons"))).first()
    assert fact.vat_percentage is None and fact.is_paid == 1 and fact.days_to_payment == 1
    assert fact.payment_day_of_week == 3  # 2024-01-02 was a Tuesday; Sunday = 1


def test_rejects_keep_raw_text_and_balance(spark, odd):
    raw = bills.raw_bills(spark, odd)
    rejects = bills.reject_rows(raw)
    accepted_distinct = bills.stage_bill_rows(raw.distinct()).filter("is_valid_record").count()
    assert rejects.count() + accepted_distinct == raw.distinct().count()
    assert rejects.filter(F.size("reject_reasons") == 0).count() == 0
    assert dict(rejects.dtypes)["bill_id"] == "string"


def test_upsert_equals_latest_over_whole_table(spark, odd):
    accepted = bills.accepted_rows(bills.raw_bills(spark, odd)).select(*bills.CURRENT_BILL_COLUMNS)
    whole = bag(bills.current_bills(accepted))
    assert len(whole) == accepted.select("bill_id").distinct().count()
    for cutoff in ("2023-06-01T00:00:00Z", "2024-07-01T00:00:00Z", "2030-01-01T00:00:00Z"):
        cut = F.lit(cutoff).cast("timestamp")
        snapshot = bills.current_bills(accepted.filter(F.col("extracted_at") < cut))
        result = upsert_latest(snapshot, accepted.filter(F.col("extracted_at") >= cut), ["bill_id"], bills.version_order())
        assert bag(result) == whole


def test_upsert_job_writes_new_snapshot(spark, sf0001, scratch_dir):
    out = bills.bill_upsert_latest(spark, sf0001, out_dir=scratch_dir)
    full = bills.bill_upsert_latest(spark, sf0001, full_refresh=True, out_dir=scratch_dir + "/full")
    assert bag(out) == bag(full)


def test_fact_job_stores_partitions(spark, sf0001, scratch_dir):
    fact = bills.fct_bills(spark, sf0001, out_dir=scratch_dir)
    assert fact.columns == bills.FACT_COLUMNS
    lazy = bills.fact_bills(spark, sf0001)
    assert bag(fact) == bag(lazy)
    import os

    version = [d for d in os.listdir(f"{scratch_dir}/fct_bills") if d.startswith("v=")][0]
    assert any(d.startswith("payment_year=") for d in os.listdir(f"{scratch_dir}/fct_bills/{version}"))


def test_reconcile_checks_hold(spark, odd):
    rows = bills.reconcile_bills(spark, odd).collect()
    assert all(r.ok for r in rows) and len(rows) == 7


def test_drifted_reader_tags_origins(spark, sf0001):
    df = bills.read_drifted_bills(spark, sf0001)
    origins = {r.origin for r in df.select("origin").distinct().collect()}
    assert origins == {"text", "typed"}
    assert dict(df.dtypes)["bill_id"] == "bigint" and dict(df.dtypes)["amount"] == "double"
    typed = df.filter("origin = 'typed'")
    assert typed.filter(F.col("payment_status") != F.lower("payment_status")).count() == 0


def written_feed(spark, folder, rows):
    raw_rows(spark, rows).write.parquet(f"{folder}/bill_feed.parquet")
    return folder


def test_broken_rule_stops_the_bills_job(spark, scratch_dir):
    # A made-up bill with a negative amount.
    bad = ("200", "REF-9", "C000000002", "2024-01-02", "-5.00", "0", "5.00", "SAR", "paid", "2024-01-01 00:00:00", EXTRACTED)
    root = written_feed(spark, scratch_dir, [CASES[0], bad])
    with pytest.raises(QualityCheckFailed, match="bills_amount_nonneg"):
        bills.build_bills(spark, root, f"{scratch_dir}/out")
    assert not path_exists(spark, f"{scratch_dir}/out/fct_bills")


def test_settlement_delays(spark, scratch_dir):
    # Made-up versions: (bill, status, hours after the first extraction, currency)
    versions = [
        (1, "pending", 0, "SAR"), (1, "paid", 4, "SAR"), (1, "paid", 9, "SAR"), (2, "pending", 1, None), (2, "paid", 3, "sar"),
        (3, "paid", 0, "SAR"), (3, "pending", 2, "SAR"), (4, "pending", 0, "USD"), (4, "pending", 5, "USD"), (4, "paid", 10, None),
        (5, "pending", 0, "SAR"), (5, "paid", 12, "SAR"), (1, "paid", 4, "SAR"),
    ]
    rows = [
        (str(b), f"REF-{b}", "C000000002", "2024-01-02", "1", "0", "1", c, s, "2024-01-01 00:00:00", EXTRACTED + dt.timedelta(hours=h))
        for b, s, h, c in versions
    ]
    got = bills.settlement_delay_by_currency(spark, written_feed(spark, scratch_dir, rows)).collect()
    month = dt.date(2024, 1, 1)
    assert {tuple(r) for r in got} == {("SAR", month, 3, 6.0, 4.0, 12.0), (None, month, 1, 10.0, 10.0, 10.0)}


def test_accepted_rows_are_parsed_once(spark, sf0001):
    """No filter on the validity flag repeats the parsing of the columns that it depends on."""
    plan = bills.accepted_rows(bills.raw_bills(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE" in plan
    assert not [line for line in plan.splitlines() if "Filter" in line and "RLIKE" in line]


def test_stored_bills_are_read_once_for_their_month_folders(spark, scratch_dir, monkeypatch, capsys):
    root = written_feed(spark, scratch_dir, [CASES[0]])
    store = bills.publish
    monkeypatch.setattr(bills, "publish", lambda df, *args, **how: df.explain() or store(df, *args, **how))
    fact, _ = bills.build_bills(spark, root, f"{scratch_dir}/out")
    # A range partitioning samples its input before it reads it.
    assert "rangepartitioning" not in capsys.readouterr().out
    assert fact.count() == read_published(spark, f"{scratch_dir}/out/fct_bills").count() == 1
