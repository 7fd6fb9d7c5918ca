"""The Spark jobs against expected-result SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from feedforge.plans import bills, quality, receivables, services

TABLES = ["bill_feed", "services_d", "services_e", "service_catalog", "txn_feed", "users_a"]

CASES = [
    ("stage_bills", bills.stage_bills, bills.STAGED_BILLS_SQL),
    ("daily_payment_summary", bills.daily_payment_summary, bills.DAILY_PAYMENT_SUMMARY_SQL),
    ("payment_status_distribution", bills.payment_status_distribution, bills.PAYMENT_STATUS_DISTRIBUTION_SQL),
    ("bills_by_status", bills.bills_by_status, bills.BILLS_BY_STATUS_SQL),
    ("redelivered_bill_rows", bills.redelivered_bill_rows, bills.REDELIVERED_BILL_ROWS_SQL),
    ("bill_upsert_latest", bills.bill_upsert_latest, bills.CURRENT_BILLS_SQL),
    ("fct_bills", bills.fct_bills, bills.BILLS_FACT_SQL),
    ("bill_amount_mismatch", bills.bill_amount_mismatch, bills.BILL_AMOUNT_MISMATCH_SQL),
    ("bills_by_reference", bills.bills_by_reference, bills.BILLS_BY_REFERENCE_SQL),
    ("customer_monthly_billing", bills.customer_monthly_billing, bills.CUSTOMER_MONTHLY_BILLING_SQL),
    ("bill_rejects", bills.bill_rejects, bills.BILL_REJECTS_SQL),
    ("receivables_aging", receivables.receivables_aging, receivables.RECEIVABLES_AGING_SQL),
    ("stage_catalog", services.stage_catalog, services.STAGED_CATALOG_SQL),
    ("catalog_misses", services.catalog_misses, services.CATALOG_MISSES_SQL),
    ("check_unique", quality.check_unique, quality.REPEATED_KEY_VALUES_SQL),
]


def duck_rows(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def key_of(row):
    return tuple("" if v is None else (f"{v:.2f}" if isinstance(v, float) else str(v)) for v in row)


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=0.006)
    return a == b


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_equals_expected_sql(spark, data_dir, name, job, sql, scale):
    root = os.path.join(data_dir, scale)
    spark_df = job(spark, root)
    got = [tuple(norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(norm(v) for v in r) for r in duck_rows(root, sql)]
    instants = [i for i, f in enumerate(spark_df.schema.fields) if f.dataType.typeName() == "timestamp"]
    # instants come back in the session zone from Spark and in UTC from DuckDB
    got = [tuple(norm(v.astimezone(dt.timezone.utc)) if i in instants and v is not None else v for i, v in enumerate(r)) for r in got]
    assert len(got) == len(want)
    got.sort(key=key_of)
    want.sort(key=key_of)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(same(x, y) for x, y in zip(g, w)), (g, w)
