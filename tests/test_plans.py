"""Physical plans: no nested-loop or cartesian joins, Python only for NFKC, pruned scans."""

from __future__ import annotations

import pytest

from feedforge.plans import bills, quality, services, transactions, users

JOIN_RED_FLAGS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda s, r: users.resolved_members(users.combined_users(s, r)),
        lambda s, r: users.identity_pairs(s, r),
        lambda s, r: users.dim_unified_users_as_written(s, r),
        lambda s, r: services.user_service_facts(s, r),
        lambda s, r: bills.daily_payment_summary(s, r),
        lambda s, r: bills.reconcile_bills(s, r),
        lambda s, r: transactions.reconcile_transactions(s, r),
        lambda s, r: transactions.json_key_registry(s, r),
    ],
)
def test_no_nested_loop_joins(spark, sf0001, build):
    plan = plan_of(build(spark, sf0001))
    assert not any(flag in plan for flag in JOIN_RED_FLAGS), plan


def test_bills_and_transactions_stay_in_the_jvm(spark, sf0001):
    for df in (bills.stage_bills(spark, sf0001), bills.daily_payment_summary(spark, sf0001),
               transactions.stage_transactions(spark, sf0001), transactions.dead_letter_rows(transactions.raw_transactions(spark, sf0001))):
        plan = plan_of(df)
        assert "EvalPython" not in plan


def test_python_only_for_unicode_normalisation(spark, sf0001):
    plan = plan_of(users.stage_user_rows(spark, sf0001))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan
    assert plan.count("nfkc") >= 1


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_of(quality.check_unique(spark, sf0001))
    scans = [line for line in plan.split("\n") if "FileScan" in line and "users_a" in line]
    assert scans and all("ReadSchema: struct<user_id:bigint>" in line for line in scans)
