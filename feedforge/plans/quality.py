"""Declared quality rules over staged tables and marts, their report and stored failures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.functions.times import LOCAL_ZONE, instant_to_local, whole_units_between
from feedforge.operators.quality import (
    ACCEPTED_VALUES,
    ERROR,
    EXPRESSION,
    NOT_NULL,
    UNIQUE,
    WARN,
    Rule,
    failing_rows,
    quality_report,
    report_of_failures,
)
from feedforge.plans import bills, services, transactions, users
from feedforge.session import cut_lineage, new_run_dir
from feedforge.sources.feeds import read_feed
from feedforge.sources.store import publish, read_published

MART_KEYS = {
    "dim_unified_users": "user_id",
    "fct_user_services": "service_key",
    "fct_bills": "bill_id",
    "fct_transactions": "transaction_id",
}

# Expression rules on the marts: (rule name, table, column, predicate text, severity).
EXPRESSION_RULES = (
    ("bills_amount_nonneg", "fct_bills", "amount", "amount >= 0", ERROR),
    ("bills_vat_nonneg", "fct_bills", "vat", "vat >= 0", ERROR),
    ("bills_total_ge_amount", "fct_bills", "total_amount", "total_amount >= amount", ERROR),
    ("txn_amount_positive", "fct_transactions", "transaction_amount", "transaction_amount > 0", WARN),
    ("users_record_count", "dim_unified_users", "source_record_count", "source_record_count >= 1", ERROR),
)


def expression_rules() -> list[Rule]:
    return [
        Rule(table, column, EXPRESSION, severity=sev, predicate=F.expr(pred), name=name)
        for name, table, column, pred, sev in EXPRESSION_RULES
    ]


def mart_rules() -> list[Rule]:
    """The declared rule set over the four marts."""
    svc = services.service_rules()
    return [
        Rule("dim_unified_users", "user_id", NOT_NULL),
        Rule("dim_unified_users", "user_id", UNIQUE),
        *svc,
        Rule("fct_bills", "bill_id", NOT_NULL),
        Rule("fct_bills", "bill_id", UNIQUE),
        Rule("fct_bills", "currency_code", ACCEPTED_VALUES, severity=WARN, values=bills.ACCEPTED_CURRENCIES),
        Rule("fct_bills", "payment_status", ACCEPTED_VALUES, values=bills.ACCEPTED_STATUSES),
        Rule("fct_transactions", "transaction_id", NOT_NULL),
        Rule("fct_transactions", "transaction_id", UNIQUE),
        Rule("fct_transactions", "transaction_timestamp", NOT_NULL, severity=WARN),
        *expression_rules(),
    ]


def mart_frames(
    spark: SparkSession, root: str, as_of: dt.date | None = None, parsed: DataFrame | None = None
) -> dict[str, DataFrame]:
    """The four marts from the raw feeds, each with its own default ``as_of`` unless one is given.

    ``parsed`` may hold the distinct transactions with their parsed documents.
    """
    dated = {"as_of": as_of} if as_of else {}
    if parsed is None:
        # Only equal rows are dropped here, so that the uniqueness rule sees repeated ids.
        parsed = transactions.parsed_rows(transactions.raw_transactions(spark, root).distinct())
    members = users.members_of(spark, root)
    return {
        "dim_unified_users": users.unified_users(spark, root, members=members, **dated),
        "fct_user_services": services.user_service_facts(spark, root, members=members, **dated),
        "fct_bills": bills.fact_bills(spark, root),
        "fct_transactions": transactions.transactions_fact(transactions.staged_from_parsed(parsed), **dated),
    }


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the required columns of staged bills and (valid) staged transactions."""
    staged_bills = bills.stage_bills(spark, root)
    staged_txns = transactions.stage_transactions(spark, root).filter(F.col("is_valid_json"))
    rules = [
        Rule("stage_bills", c, NOT_NULL)
        for c in ("bill_id", "billing_system_reference_no", "amount", "vat", "payment_date", "customer_id")
    ] + [
        Rule("stage_transactions", c, NOT_NULL)
        for c in ("transaction_id", "merchant_id", "transaction_amount", "transaction_timestamp")
    ]
    report = quality_report({"stage_bills": staged_bills, "stage_transactions": staged_txns}, rules)
    return report.select("table_name", "column_name", "failures", (F.col("failures") == 0).alias("passed"))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated non-NULL key values of raw tables, compared exactly as stored."""
    keys = (("bill_feed", "bill_id"), ("txn_feed", "transaction_id"), ("users_a", "user_id"), ("services_d", "service_id"))
    parts = []
    for table, column in keys:
        df = read_feed(spark, root, table).select(F.col(column).cast("string").alias("key_value"))
        parts.append(
            df.filter(F.col("key_value").isNotNull())
            .groupBy("key_value")
            .agg(F.count("*").alias("occurrences"))
            .filter(F.col("occurrences") >= 2)
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "key_value", "occurrences")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values outside the accepted lists, with their row counts and severity."""
    staged_bills = bills.stage_bills(spark, root)
    dlq = transactions.dead_letter_rows(transactions.raw_transactions(spark, root))
    rules = (
        ("stage_bills.currency_code", staged_bills, "currency_code", bills.ACCEPTED_CURRENCIES, WARN),
        ("stage_bills.payment_status", staged_bills, "payment_status", bills.ACCEPTED_STATUSES, ERROR),
        ("transaction_dead_letters.error_type", dlq, "error_type", transactions.DEAD_LETTER_TYPES, ERROR),
    )
    parts = []
    for name, df, column, values, severity in rules:
        c = F.col(column)
        parts.append(
            df.filter(c.isNotNull() & ~c.isin(*values))
            .groupBy(c.alias("bad_value"))
            .agg(F.count("*").alias("occurrences"))
            .select(F.lit(name).alias("rule_column"), "bad_value", "occurrences", F.lit(severity).alias("severity"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_expression(spark: SparkSession, root: str) -> DataFrame:
    frames = {
        "fct_bills": bills.fact_bills(spark, root),
        "fct_transactions": transactions.fact_transactions(spark, root),
        "dim_unified_users": users.unified_users(spark, root),
    }
    report = quality_report(frames, expression_rules())
    return report.select(F.col("test").alias("rule"), "failures", "severity", "status")


def check_freshness(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime = dt.datetime(2025, 1, 1, 0, 0, 0),
    max_age_hours: int = 48,
) -> DataFrame:
    """Newest record of each feed against ``as_of`` (a Riyadh wall-clock time)."""
    bill_times = bills.raw_bills(spark, root).select(instant_to_local(F.col("extracted_at"), LOCAL_ZONE).alias("t"))
    txn_times = transactions.stage_transactions(spark, root).select(
        F.convert_timezone(F.lit("UTC"), F.lit(LOCAL_ZONE), F.col("created_at")).alias("t")
    )
    user_times = users.stage_feed(read_feed(spark, root, "users_a"), users.USER_FEEDS[0]).select(
        F.col("last_updated").alias("t")
    )
    parts = []
    for name, df in (("bill_feed", bill_times), ("txn_feed", txn_times), ("users_a", user_times)):
        parts.append(df.agg(F.max("t").alias("newest")).select(F.lit(name).alias("feed_name"), "newest"))
    newest = parts[0].unionByName(parts[1]).unionByName(parts[2])
    as_of_col = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    age = whole_units_between(F.col("newest"), as_of_col, 3_600_000_000)
    return newest.select(
        "feed_name",
        "newest",
        age.cast("bigint").alias("age_hours"),
        F.coalesce(age <= max_age_hours, F.lit(False)).alias("fresh"),
    )


def materialized_marts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four marts, each checkpointed once so every rule reads stored rows."""
    return {name: cut_lineage(df) for name, df in mart_frames(spark, root).items()}


def quality_report_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the declared rule set over the four marts and store the failing rows of every rule."""
    failures = failing_rows(materialized_marts(spark, root), mart_rules(), MART_KEYS)
    path = f"{out_dir or new_run_dir(spark, 'quality_report')}/test_failures"
    return report_of_failures(stored_failures(failures, path), mart_rules())


def stored_failures(failures: DataFrame, path: str) -> DataFrame:
    """Failing rows, stored partitioned by rule and read back; each run writes a new version over the previous one."""
    publish(failures, path, partition_by=("rule_id",))
    return read_published(failures.sparkSession, path, failures.schema)


def stored_test_failures(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Failing rows of every rule, stored one folder per rule, read back."""
    path = f"{out_dir or new_run_dir(spark, 'stored_test_failures')}/test_failures"
    failures = failing_rows(materialized_marts(spark, root), mart_rules(), MART_KEYS)
    return stored_failures(failures, path).select("rule_id", "failing_key", "n")


# Expected results in SQL (DuckDB, raw tables as views): repeated key values as stored.
REPEATED_KEY_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS key_value, count(*) AS occurrences "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) >= 2"
    for t, c in (("bill_feed", "bill_id"), ("txn_feed", "transaction_id"), ("users_a", "user_id"), ("services_d", "service_id"))
)
