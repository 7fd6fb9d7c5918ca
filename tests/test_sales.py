"""The sales cube, revenue under certificates and receivables by age."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from feedforge.plans import bills, receivables, sales, transactions
from feedforge.sources.feeds import FEED_SCHEMAS, read_feed
from tests.bags import bag
from tests.test_expected_sql import key_of, same
from tests.test_merchants import raw, txn


def assert_equals_sql(got, fact, sql, folder):
    """Compare ``got`` with ``sql`` run over the stored ``fact``."""
    fact.write.parquet(f"{folder}/fact")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW fct_transactions AS SELECT * FROM read_parquet('{folder}/fact/*.parquet')")
    want = sorted(con.execute(sql).fetchall(), key=key_of)
    rows = sorted((tuple(r) for r in got.collect()), key=key_of)
    assert len(rows) == len(want) > 0
    assert all(same(x, y) for g, w in zip(rows, want) for x, y in zip(g, w, strict=True))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cube_equals_sql(spark, data_dir, scale, scratch_dir):
    root = os.path.join(data_dir, scale)
    cube = sales.transaction_cube(spark, root, f"{scratch_dir}/out")
    assert_equals_sql(cube, transactions.fact_transactions(spark, root), sales.SALES_CUBE_SQL, scratch_dir)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_revenue_under_certificate_equals_sql(spark, data_dir, scale, scratch_dir):
    root = os.path.join(data_dir, scale)
    both = transactions.raw_transactions(spark, root).unionByName(read_feed(spark, root, "txn_archive"))
    got = sales.certified_revenue_coverage(spark, root)
    assert_equals_sql(got, transactions.fact_of(both), sales.REVENUE_UNDER_CERTIFICATE_SQL, scratch_dir)


def test_a_day_counts_as_covered_once_and_to_its_last_day(spark):
    rows = [
        txn("T1", "M1", "2024-01-05", amount=1),  # before any certificate
        txn("T2", "M1", "2024-01-10", amount=2, certificate="A", expiry="2024-01-20"),
        txn("T3", "M1", "2024-01-12", amount=4, certificate="B", expiry="2024-01-15"),
        txn("T4", "M1", "2024-01-20", amount=8, certified=False),  # last day of A, whose longer term outlasts B
        txn("T5", "M1", "2024-01-21", amount=16),
        txn("T6", "M1", "2024-01-22", amount=32, certificate="C"),  # never expires, so never in force
        txn("T7", "M2", "2024-01-12", amount=None, currency=None),
    ]
    assert bag(sales.revenue_under_certificate(transactions.fact_of(raw(spark, rows)))) == {
        ("M1", dt.date(2024, 1, 1), "SAR", 6, 3, 63.0, 14.0): 1,
        ("M2", dt.date(2024, 1, 1), None, 1, 0, 0.0, 0.0): 1,
    }


def test_empty_feeds_give_empty_reports(spark):
    no_sales = transactions.fact_of(raw(spark, []))
    assert sales.sales_cube(no_sales).count() == 0
    assert sales.revenue_under_certificate(no_sales).count() == 0
    no_bills = bills.accepted_rows(spark.createDataFrame([], FEED_SCHEMAS["bill_feed"]))
    assert receivables.aging_by_month_end(no_bills).count() == 0


def test_bill_stays_open_until_a_later_version_pays_it(spark):
    def version(status, day, amount="10", created="2024-01-10 08:00:00"):
        """A made-up version of bill 1, extracted at noon UTC of ``day``."""
        at = dt.datetime.fromisoformat(f"{day}T12:00:00+00:00")
        return dict(
            bill_id="1", billing_system_reference_no="R", customer_id="C", payment_date="2024-01-01", amount=amount, vat="0",
            total_amount=amount, currency="SAR", status=status, created_at=created, extracted_at=at,
        )

    rows = [version("pending", "2024-01-11"), version("pending", "2024-03-02", "12"), version("paid", "2024-05-01")]
    other = [version("pending", "2024-04-05", created=None) | {"bill_id": "2"}]
    frame = spark.createDataFrame([[r[c] for c in FEED_SCHEMAS["bill_feed"].names] for r in rows + rows[:1] + other], FEED_SCHEMAS["bill_feed"])
    assert bag(receivables.aging_by_month_end(bills.accepted_rows(frame))) == {
        (dt.date(2024, 1, 31), "SAR", "0-30", 1, 10.0): 1,
        (dt.date(2024, 2, 29), "SAR", "31-60", 1, 10.0): 1,
        (dt.date(2024, 3, 31), "SAR", "61-90", 1, 12.0): 1,
        (dt.date(2024, 4, 30), "SAR", "over 90", 1, 12.0): 1,
        (dt.date(2024, 4, 30), "SAR", "unknown", 1, 10.0): 1,
        (dt.date(2024, 5, 31), "SAR", "unknown", 1, 10.0): 1,
    }
