"""Marts are judged before readers see them; failing rows are stored whatever the verdict."""

import datetime as dt

import pytest

from feedforge.operators.quality import ACCEPTED_VALUES, EXPRESSION, NOT_NULL, UNIQUE, WARN, QualityCheckFailed, Rule
from feedforge.plans import marts, quality
from feedforge.sources.store import current_version, read_published
from pyspark.sql import functions as F
from tests.bags import bag

NOW, AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc), dt.date(2024, 7, 1)


def test_marts_with_errors_are_held_back(spark, scratch_dir):
    frame = lambda key, *values: spark.createDataFrame([(v,) for v in values], f"{key} long")
    rules = [
        Rule("dim_unified_users", "user_id", NOT_NULL),
        Rule("dim_unified_users", "user_id", UNIQUE),
        Rule("fct_transactions", "transaction_id", EXPRESSION, severity=WARN, predicate=F.col("transaction_id") > 1, name="above_one"),
    ]
    def run(people, **how):
        frames = {"dim_unified_users": frame("user_id", *people), "fct_user_services": frame("service_key", 1), "fct_transactions": frame("transaction_id", 1, 2)}
        return {tuple(r) for r in marts.publish_checked(spark, frames, rules, scratch_dir, AS_OF, NOW, **how).collect()}

    seen = lambda name: current_version(spark, f"{scratch_dir}/{name}")
    good = ("fct_transactions", 2, 0, 1, True)
    assert run([1, 2]) == {("dim_unified_users", 2, 0, 0, True), ("fct_user_services", 1, 0, 0, True), good}
    before = seen("dim_unified_users"), seen("fct_user_services"), seen("fct_transactions")
    # Services refer to people and are held back with them.
    assert run([1, 1, None]) == {("dim_unified_users", 3, 2, 0, False), ("fct_user_services", 1, 0, 0, False), good}
    after = seen("dim_unified_users"), seen("fct_user_services"), seen("fct_transactions")
    assert before[:2] == after[:2] and before[2] != after[2]
    failures = {(r["rule_id"], r["failing_key"], r["n"]) for r in read_published(spark, f"{scratch_dir}/test_failures").collect()}
    assert failures == {("dim_unified_users.user_id.not_null", None, 1), ("dim_unified_users.user_id.unique", "1", 2), ("fct_transactions.transaction_id.above_one", "1", 1)}
    assert {r[4] for r in run([None], together=True)} == {False}
    assert seen("fct_transactions") == after[2]


def test_stored_marts_are_read_only_for_broken_rules_and_keys(spark, scratch_dir, monkeypatch, capsys):
    frames = {"fct_transactions": spark.createDataFrame([(1, "SAR"), (2, None)], "transaction_id long, currency_code string")}
    positive = Rule("fct_transactions", "transaction_id", EXPRESSION, predicate=F.col("transaction_id") > 0, name="positive")
    accepted = lambda *values: Rule("fct_transactions", "currency_code", ACCEPTED_VALUES, values=values)
    find = marts.failing_rows

    def explained(*args):
        find(*args).explain()
        return find(*args)

    monkeypatch.setattr(marts, "failing_rows", explained)
    for rules, scans, errors in (
        ([positive, accepted("SAR")], 0, 0),
        ([positive, accepted("SAR"), Rule("fct_transactions", "transaction_id", UNIQUE)], 1, 0),
        ([positive, accepted("USD")], 1, 1),
    ):
        capsys.readouterr()
        verdict = marts.publish_checked(spark, frames, rules, scratch_dir, AS_OF, NOW).first()
        assert capsys.readouterr().out.count("FileScan") == scans
        assert tuple(verdict) == ("fct_transactions", 2, errors, 0, not errors)


def test_bills_are_computed_once_for_their_month_folders(spark, scratch_dir, monkeypatch, capsys):
    bills = spark.createDataFrame([(i, 2024, i % 3 or None) for i in range(9)], "bill_id long, payment_year long, payment_month long")
    store = marts.stage
    monkeypatch.setattr(marts, "stage", lambda df, *args: df.explain() or store(df, *args))
    marts.publish_checked(spark, {"fct_bills": bills}, [Rule("fct_bills", "bill_id", UNIQUE)], scratch_dir, AS_OF, NOW)
    # A range partitioning samples its input before it reads it.
    assert "rangepartitioning" not in capsys.readouterr().out
    assert bag(read_published(spark, f"{scratch_dir}/fct_bills").select(*bills.columns)) == bag(bills)


def test_failed_rebuild_leaves_no_new_mart(spark, sf0001, scratch_dir, monkeypatch):
    counts = {r[0]: r[1] for r in marts.build_marts(spark, sf0001, scratch_dir, loaded_at=NOW).collect()}
    names = ["dim_unified_users", "fct_user_services", "fct_bills", "fct_transactions"]
    assert set(counts) == {*names, "bill_rejects", "transaction_dead_letters", "quality_report"}
    for name, rows in counts.items():
        stored = read_published(spark, f"{scratch_dir}/{name}")
        assert stored.count() == rows and "_as_of" in stored.columns
    before = [current_version(spark, f"{scratch_dir}/{name}") for name in names]
    never = Rule("fct_bills", "amount", EXPRESSION, predicate=F.lit(False), name="never_holds")
    rules = quality.mart_rules()
    monkeypatch.setattr(quality, "mart_rules", lambda: [*rules, never])
    with pytest.raises(QualityCheckFailed, match="never_holds=" + str(counts["fct_bills"])):
        marts.build_marts(spark, sf0001, scratch_dir)
    assert [current_version(spark, f"{scratch_dir}/{name}") for name in names] == before
    failures = read_published(spark, f"{scratch_dir}/test_failures").filter("rule_id = 'fct_bills.amount.never_holds'")
    assert failures.count() == counts["fct_bills"]
