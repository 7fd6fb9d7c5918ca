"""Merchant jobs on small made-up transactions, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from feedforge.plans import merchants, transactions
from feedforge.sources.feeds import FEED_SCHEMAS, read_feed
from tests.bags import bag


def txn(tid, merchant, day, amount=1, name=None, certificate=None, expiry=None, currency="SAR", certified=True):
    """A made-up transaction row at 10:00 UTC of ``day`` (no time at all when ``day`` is None)."""
    doc = {
        "merchant": {"id": merchant, "name": name},
        "transaction": {"amount": {"value": amount, "currency": currency}, "timestamp": day and f"{day}T10:00:00"},
        "certification": {"halal_certified": certified, "certificate_id": certificate, "expiry_date": expiry},
    }
    return tid, None, json.dumps(doc), "2024-01-01 00:00:00"


def raw(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMAS["txn_feed"])


def test_dimension_takes_each_value_from_its_newest_row(spark):
    rows = [
        txn("T1", "M1", "2024-01-01", name="Old", certificate="C1", expiry="2024-09-01"),
        txn("T2", "M1", "2024-02-01", name="New", certificate="C2", expiry="2024-06-30"),
        txn("T3", "M1", "2024-03-01", certificate="C2", expiry="2024-05-01"),
        txn("T4", "M1", None, name="Undated", certificate="C3", expiry="2030-01-01"),
        txn("T5", "M2", "2024-01-01", name="a"),
        txn("T6", "M2", "2024-01-01", name="b"),
        txn("T7", None, "2024-01-01"),
    ]
    fact = transactions.fact_of(raw(spark, rows + rows[:1]))
    got = {r.merchant_id: r for r in merchants.merchant_dimension(fact, dt.date(2024, 7, 1)).collect()}
    assert set(got) == {"M1", "M2"}
    m1 = got["M1"]
    assert (m1.merchant_name, m1.certificate_id, m1.certificate_expiry_date) == ("New", "C2", dt.date(2024, 6, 30))
    assert m1.is_certificate_valid is False and m1.transaction_count == 4
    assert m1.first_transaction_at == dt.datetime(2024, 1, 1, 13) and m1.last_transaction_at == dt.datetime(2024, 3, 1, 13)
    assert got["M2"].merchant_name == "b" and got["M2"].is_certificate_valid is None


def test_refunds_reduce_revenue_once_each(spark):
    money = merchants.transaction_money(raw(spark, [
        txn("T1", "M1", "2024-01-01", amount=10.1), txn("T1", "M1", "2024-01-01", amount=10.1),
        txn("T2", "M1", "2024-01-01", amount="0.2"), txn("T3", None, "2024-01-01", amount=None, currency=None),
    ]))
    # made-up refunds: padded, repeated, unreadable, and one without its transaction
    refunds = spark.createDataFrame([
        ("R1", "T1", "refund", " 3.00005 ", "x"), ("R1", "T1", "refund", " 3.00005 ", "x"), ("R2", "T1", None, "9", "x"),
        ("R3", "T2", "reversal", "null", "x"), ("R4", "T9", "refund", "1", "x"), ("R5", "T9", "refund", None, "x"),
    ], FEED_SCHEMAS["refund_feed"])
    outcomes = merchants.refund_outcomes(refunds, money)
    reasons = {r.refund_id: r.reject_reasons for r in outcomes.collect()}
    assert reasons == {"R1": [], "R2": [], "R3": ["amount"], "R4": ["transaction_id"], "R5": ["amount", "transaction_id"]}
    got = merchants.net_revenue(money, outcomes.filter("size(reject_reasons) = 0"))
    assert bag(got) == {
        ("M1", "SAR", Decimal("10.3000"), 2, Decimal("12.0001"), Decimal("-1.7001")): 1,
        (None, None, Decimal("0.0000"), 0, Decimal("0.0000"), Decimal("0.0000")): 1,
    }


def test_renewal_gap_runs_from_expiry_to_the_next_certificate(spark):
    rows = [
        txn("T1", "M1", "2024-01-01", certificate="A", expiry="2024-02-01"),
        txn("T2", "M1", "2024-02-11", certificate="B", expiry="2024-12-31"),
        txn("T3", "M1", "2024-03-01", certificate="A", expiry="2024-02-01"),
        txn("T4", "M1", "2024-12-01", certificate="C"),
        txn("T5", "M1", "2024-12-05", certificate="D", certified=False),
        txn("T6", "M2", "2024-01-01", certificate="A", expiry="2024-02-01"),
    ]
    assert bag(merchants.renewal_gaps(transactions.fact_of(raw(spark, rows)))) == {
        ("M1", "A", dt.date(2024, 2, 1), "B", dt.date(2024, 2, 11), 10): 1,
        ("M1", "B", dt.date(2024, 12, 31), "C", dt.date(2024, 12, 1), -30): 1,
    }


def test_stored_jobs_cover_every_merchant_and_transaction(spark, odd):
    fact = transactions.fact_transactions(spark, odd)
    with_merchant = fact.filter("merchant_id is not null")
    dim = merchants.dim_merchants(spark, odd)
    assert dim.count() == with_merchant.select("merchant_id").distinct().count()
    assert dim.groupBy().sum("transaction_count").first()[0] == with_merchant.count()
    revenue = merchants.merchant_net_revenue(spark, odd)
    exact = transactions.json_decimal_amounts(spark, odd).distinct().groupBy().sum("amount_decimal").first()[0]
    assert revenue.groupBy().sum("gross_revenue").first()[0] == exact
    assert revenue.groupBy().sum("refund_count").first()[0] <= read_feed(spark, odd, "refund_feed").distinct().count()


def test_reports_shuffle_no_documents(spark, odd):
    plan = transactions.merchant_certification_summary(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert all("transaction_data" not in line for line in plan.split("\n") if "Exchange" in line)
    assert "ExistingRDD" not in plan
