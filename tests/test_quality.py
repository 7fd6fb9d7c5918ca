"""Planted faults are caught by the quality rules, and every rule reports its failing rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedforge.operators.quality import (
    ACCEPTED_VALUES,
    EXPRESSION,
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    WARN,
    QualityCheckFailed,
    Rule,
    failing_rows,
    quality_report,
    raise_on_errors,
    report_of_failures,
    require_unique_not_null,
)


def tables(spark):
    # made-up rows with one planted fault per rule
    facts = spark.createDataFrame(
        [("k1", "u1", "SAR", 5.0), ("k2", "u9", "GBP", -1.0), ("k2", None, "GBP", 3.0), (None, "u1", None, None)],
        "key string, user string, currency string, amount double",
    )
    dim = spark.createDataFrame([("u1",)], "user_id string")
    return {"facts": facts, "dim": dim}


def rules():
    return [
        Rule("facts", "key", NOT_NULL),
        Rule("facts", "key", UNIQUE),
        Rule("facts", "currency", ACCEPTED_VALUES, severity=WARN, values=("SAR", "USD")),
        Rule("facts", "user", RELATIONSHIPS, parent=("dim", "user_id")),
        Rule("facts", "amount", EXPRESSION, predicate=F.col("amount") >= 0, name="amount_nonneg"),
    ]


def test_report_counts(spark):
    report = {(r.column_name, r.test): (r.failures, r.status) for r in quality_report(tables(spark), rules()).collect()}
    assert report == {
        ("key", "not_null"): (1, "error"),
        ("key", "unique"): (1, "error"),
        ("currency", "accepted_values"): (1, "warn"),
        ("user", "relationships"): (1, "error"),
        ("amount", "amount_nonneg"): (1, "error"),
    }


def test_failing_rows(spark):
    rows = {(r.rule_id, r.failing_key, r.n) for r in failing_rows(tables(spark), rules(), {"facts": "key"}).collect()}
    assert rows == {
        ("facts.key.not_null", None, 1),
        ("facts.key.unique", "k2", 2),
        ("facts.currency.accepted_values", "GBP", 2),
        ("facts.user.relationships", "k2", 1),
        ("facts.amount.amount_nonneg", "k2", 1),
    }


def test_failing_rows_give_the_report(spark):
    found = failing_rows(tables(spark), rules(), {"facts": "key"})
    assert sorted(report_of_failures(found, rules()).collect()) == sorted(quality_report(tables(spark), rules()).collect())


def test_row_rules_read_a_table_once(spark, capsys):
    own = [Rule("facts", c, NOT_NULL) for c in ("key", "key", "key")]
    failing_rows(tables(spark), own, {"facts": "key"}).explain()
    assert capsys.readouterr().out.count("Scan ") == 1


def test_errors_raise_and_warnings_do_not(spark):
    t = tables(spark)
    try:
        raise_on_errors(quality_report(t, rules()))
        raise AssertionError("expected a failure")
    except QualityCheckFailed:
        pass
    raise_on_errors(quality_report(t, [rules()[2]]))
    require_unique_not_null(t["dim"], "user_id", "dim")


def test_mart_quality_report_passes_error_rules(spark, sf0001):
    from feedforge.plans.quality import quality_report_job

    report = quality_report_job(spark, sf0001).collect()
    assert {r.status for r in report if r.severity == "error"} == {"pass"}
    assert len({(r.table_name, r.column_name, r.test) for r in report}) == len(report)


def test_freshness_ignores_session_zone(spark, sf0001):
    import datetime as dt

    from feedforge.plans.quality import check_freshness

    rows = {r.feed_name: r for r in check_freshness(spark, sf0001, as_of=dt.datetime(2025, 1, 1)).collect()}
    users_newest = rows["users_a"].newest
    hours = int((dt.datetime(2025, 1, 1) - users_newest).total_seconds() // 3600)
    assert abs(rows["users_a"].age_hours - hours) <= 1 and rows["users_a"].fresh == (rows["users_a"].age_hours <= 48)
