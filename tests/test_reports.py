"""Reports over a few made-up feed rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from feedforge.plans import marts, services, transactions, users
from feedforge.sources.feeds import FEED_SCHEMAS, feed_path
from feedforge.sources.store import read_published


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def doc(merchant, name, category, amount, currency, time, method, certified, certificate, expiry):
    return json.dumps({
        "merchant": {"id": merchant, "name": name, "category": category},
        "transaction": {"amount": {"value": amount, "currency": currency}, "timestamp": time, "payment_method": method},
        "certification": {"halal_certified": certified, "certificate_id": certificate, "expiry_date": expiry},
    })


# Made-up feeds: a redelivered transaction, one late after local midnight, one with cut-off JSON;
# two user records of one person, and services of both feeds.
FEEDS = {
    "txn_feed": [
        *[("T1", "Shop", doc("M1", "Shop", "Food", 100, "SAR", "2024-06-01T10:00:00", "card", True, "C1", "2024-05-01"), "2024-06-01 10:30:00")] * 2,
        ("T2", "Shop", doc("M1", "shop", "Food", 50.5, "SAR", "2024-06-01T22:00:00", "card", True, "C1", "2024-05-01"), "2024-06-02 02:00:00"),
        ("T3", "Cafe", doc("M2", "Cafe", None, 10, "XYZ", "2024-06-03T10:00:00", "cash", False, "C2", "2024-07-31"), "2024-06-03 10:00:00"),
        ("T4", "Bad", '{"merchant": ', "2024-06-03 10:00:00"),
    ],
    "users_a": [("system_a", 1, "ann@x.co", "0501111111", "ACTIVE", "2024-01-01", "2024-06-01")],
    "users_b": [("system_b", "U1", "ANN@x.co", "0502222222", "Y", "2024-02-01", "2024-12-22")],
    "users_c": [("system_c", "g1", "bob@x.co", None, "INACTIVE", "2024-01-01", "2024-01-01")],
    "services_d": [
        ("system_d", 7, "Data", "dp", "1", "prov", "ACTIVE", "2024-01-01", "2024-03-01"),
        ("system_d", 8, "Data", "DP ", "U1", "prov", "ACTIVE", "2024-02-01", None),
    ],
    "services_e": [("system_e", "S1", "Voice", "VX", "bob@x.co", "v", "N", "2024-01-01", None)],
    "service_catalog": [("DP", "Data Plus", "DATA", "d")],
}
MAY, JULY = dt.date(2024, 5, 1), dt.date(2024, 7, 31)
FIRST, SECOND, THIRD = dt.date(2024, 6, 1), dt.date(2024, 6, 2), dt.date(2024, 6, 3)


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("feeds"))
    for name, rows in FEEDS.items():
        spark.createDataFrame(rows, FEED_SCHEMAS[name]).write.parquet(feed_path(root, name))
    return root


@pytest.mark.parametrize("report,want", [
    (transactions.merchant_certification_summary, [
        ("Shop", "Food", 1, 100.0, 100.0, True, "C1", MAY, False),
        ("shop", "Food", 1, 50.5, 50.5, True, "C1", MAY, False),
        ("Cafe", None, 1, 10.0, 10.0, False, "C2", JULY, True),
    ]),
    (transactions.payment_method_certification, [("card", True, 2, 150.5, 75.25), ("cash", False, 1, 10.0, 10.0)]),
    (transactions.hourly_transaction_patterns, [(1, "Food", 1, 50.5, 50.5), (13, None, 1, 10.0, 10.0), (13, "Food", 1, 100.0, 100.0)]),
], ids=lambda v: getattr(v, "__name__", ""))
def test_ordered_transaction_reports(spark, feeds, report, want):
    assert rows_of(report(spark, feeds)) == want


@pytest.mark.parametrize("report,want", [
    (transactions.certificate_expiry_monitor, {
        ("M1", "Shop", "Food", "C1", MAY, False, -61, 1, 100.0), ("M1", "shop", "Food", "C1", MAY, False, -61, 1, 50.5)}),
    (transactions.certification_totals, {(True, 2, 150.5), (False, 1, 10.0)}),
    (transactions.merchant_daily_revenue, {
        ("M1", FIRST, "SAR", 1, 100.0, 1), ("M1", SECOND, "SAR", 1, 50.5, 1), ("M2", THIRD, "XYZ", 1, 10.0, 0)}),
    (transactions.certificates_expiring_soon, {("C2", JULY, 30, "M2", 1, 10.0)}),
    (transactions.currency_mix, {("SAR", 2, 150.5, 2 / 3, True), ("XYZ", 1, 10.0, 1 / 3, False)}),
    (transactions.expired_certificate_transactions, {
        ("T1", "M1", "C1", MAY, FIRST, 31, 100.0), ("T2", "M1", "C1", MAY, SECOND, 32, 50.5)}),
    (transactions.late_transactions, {("M1", 1, 2, 14400), ("M2", 0, 1, 0)}),
    (transactions.merchant_name_variants, {("M1", 2, 1, "shop")}),
    (users.source_participation, {(1, 1, 50.0), (2, 1, 50.0)}),
    (users.unified_user_count, {(2,)}),
    (users.users_by_record_count, {(1, 1), (2, 1)}),
    (users.identity_component_sizes, {(1, 1, 1), (2, 1, 2)}),
    (services.services_by_category_provider, {("DATA", "prov", 2, 1, 2, 105.5), ("VX", "v", 1, 1, 1, 182.0)}),
], ids=lambda v: getattr(v, "__name__", ""))
def test_unordered_reports(spark, feeds, report, want):
    got = rows_of(report(spark, feeds))
    assert len(got) == len(want) and set(got) == want


def test_dead_letters_are_reported(spark, feeds):
    assert [r[:3] for r in rows_of(transactions.dead_letter_report(spark, feeds))] == [("T4", "Bad", "INVALID_JSON_FORMAT")]
    assert [r.transaction_id for r in transactions.dead_letter_scan(spark, feeds).collect()] == ["T4"]


def test_people_and_their_services(spark, feeds):
    person = rows_of(users.multi_source_users(spark, feeds))
    assert [r[1:] for r in person] == [("ann@x.co", "966501111111", "system_a, system_b", 2, 10)]
    ann = person[0][0]
    assert rows_of(users.survivorship_conflicts(spark, feeds)) == [(ann, 1, 2, 1, 2)]
    active = rows_of(services.active_user_services(spark, feeds))
    assert active == [(ann, "ann@x.co", "966501111111", "system_a, system_b", 2, 1, "Data Plus")]
    tenure = {r.unified_user_id: tuple(r)[1:] for r in services.user_service_tenure(spark, feeds).collect()}
    assert tenure.pop(ann) == (2, 1, 211, 151, dt.datetime(2024, 1, 1))
    assert list(tenure.values()) == [(1, 1, 182, 182, dt.datetime(2024, 1, 1))]
    conflicts = {(r.source_system, r.conflict) for r in services.service_flag_conflicts(spark, feeds).collect()}
    assert conflicts == {("system_d", "active_but_ended"), ("system_e", "inactive_but_open")}


def test_refreshed_reports_are_counted_as_stored(spark, tmp_path):
    # No document is damaged, so the report of dead letters is empty.
    for name, rows in FEEDS.items():
        spark.createDataFrame(rows[:-1] if name == "txn_feed" else rows, FEED_SCHEMAS[name]).write.parquet(feed_path(str(tmp_path), name))
    bill = ("1", "REF-1", "c1", "2024-06-01 10:00:00", "100", "15", "115", "SAR", "paid", "2024-06-01 09:00:00", dt.datetime(2024, 6, 2))
    spark.createDataFrame([bill], FEED_SCHEMAS["bill_feed"]).write.parquet(feed_path(str(tmp_path), "bill_feed"))
    report = marts.refresh_reports(spark, str(tmp_path), f"{tmp_path}/out")
    assert report.inputFiles() == []  # counted while they were written, not read again
    counts = dict(rows_of(report))
    stored = {name: read_published(spark, f"{tmp_path}/out/reports/{name}").count() for name in counts}
    assert counts == stored and len(counts) == 11
    assert counts["dead_letter_report"] == 0 and counts["bills_by_reference"] == 1 and counts["source_participation"] == 2
