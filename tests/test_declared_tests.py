"""Declared data tests, column profiles and user quarantines on made-up rows and the odd tables."""

from __future__ import annotations

from feedforge.operators.profiling import profile_columns
from feedforge.plans import assertions, marts, users
from feedforge.sources.store import read_published
from tests.bags import bag


def test_profile_counts_shapes(spark):
    values = [None, "", "  ", " -07 ", "1.5", "1.", "2024-02-29", "2023-02-29", "2024-01-01x", "١", "1.5"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = profile_columns({"t": df, "none": df.limit(0)})
    assert bag(got) == {("t", "v", 11, 1, 2, 9, 11, 1, 3, 1): 1, ("none", "v", 0, 0, 0, 0, None, 0, 0, 0): 1}


def test_user_rejects_name_each_broken_rule(spark):
    # made-up user records
    rows = [
        ("system_a", "1", "a@b.co", "05", "maybe", "2024-13-01", None),
        ("system_a", "2", "a@b.co", "05", " NULL ", " 0000-00-00 ", None),
        ("system_a", "x" * 65, "a@b.co", "05", "ACTIVE", "2024-01-01", None),
        ("system_a", "x" * 64, "a@b.co", "05", "ACTIVE", "2024-01-01", None),
    ]
    columns = "source_system string, user_id string, email string, phone_number string, status string, created_at string, last_updated string"
    raw = spark.createDataFrame(rows + rows[:1], columns)
    got = users.contract_rejects(users.stage_feed(raw, users.USER_FEEDS[0], keep_raw=True))
    assert bag(got) == {
        ("system_a", "1", "2024-13-01", "maybe", ("created_at", "is_active")): 1,
        ("system_a", "x" * 65, "2024-01-01", "ACTIVE", ("user_id",)): 1,
    }


def test_old_ids_follow_their_records(spark, odd):
    pairs = "email string, phone_number string"
    old = spark.createDataFrame([("a@x.co", "1"), ("b@x.co", "2"), ("c@x.co", None)], pairs)
    joining = spark.createDataFrame([("a@x.co", "2")], pairs)
    before = {r.old_user_id: r for r in users.rekey_map(old, old).collect()}
    assert len(before) == 3 and not any(r.is_changed for r in before.values())
    after = users.rekey_map(old, old.unionByName(joining)).collect()
    assert {r.old_user_id for r in after} == set(before)
    assert sorted(r.merged_people for r in after) == [1, 2, 2] and len({r.new_user_id for r in after}) == 2


def test_declared_tests_report_and_store_failures(spark, odd, scratch_dir):
    report = {(r.table_name, r.column_name, r.test): r for r in assertions.declared_assertions(spark, odd, scratch_dir).collect()}
    assert len(report) == 52
    repeated = report["bill_feed", "bill_id", "unique"]
    assert repeated.failures > 0 and repeated.status == "error"
    stored = read_published(spark, f"{scratch_dir}/test_failures")
    assert stored.filter("rule_id = 'bill_feed.bill_id.unique'").count() == repeated.failures
    assert report["stage_bills", "payment_date", "not_null"].severity == "warn"


def test_reports_come_from_the_stored_marts(spark, odd, scratch_dir):
    counts = {r.report_name: r.row_count for r in marts.refresh_reports(spark, odd, scratch_dir).collect()}
    assert len(counts) == 11 and counts["multi_source_users"] == users.multi_source_users(spark, odd).count()
    assert spark.table("dim_unified_users").filter("source_record_count > 1").count() == counts["multi_source_users"]
    assert "_loaded_at" in read_published(spark, f"{scratch_dir}/reports/dead_letter_report").columns
