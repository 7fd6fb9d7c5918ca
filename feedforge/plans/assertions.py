"""Declared data tests on raw, staged and intermediate tables and on the marts.

They add to the rules of ``plans.quality``, which guard the marts before they are published.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from feedforge.operators.profiling import profile_columns
from feedforge.operators.quality import ACCEPTED_VALUES, NOT_NULL, UNIQUE, WARN, Rule, failing_rows, report_of_failures
from feedforge.plans import bills, quality, services, transactions, users
from feedforge.session import cut_lineage, new_run_dir
from feedforge.sources.feeds import read_feed

# Columns that identify a row: never NULL, never repeated.
KEYS = {
    "bill_feed": "bill_id",
    "txn_feed": "transaction_id",
    "service_catalog": "service_code",
    "stage_catalog": "service_code",
    "stage_users": "user_key",
    "stage_services": "service_key",
    "stage_bills": "bill_id",
    "stage_transactions": "transaction_id",
    "transaction_dead_letters": "transaction_id",
    "user_survivorship": "global_user_id",
}

BILL_COLUMNS = ("billing_system_reference_no", "amount", "vat", "total_amount", "currency_code")
PERSON_COLUMNS = ("is_active", "source_systems", "source_record_count")

# Further columns that must hold a value.
REQUIRED = {
    "stage_bills": BILL_COLUMNS,
    "fct_bills": (*BILL_COLUMNS, "payment_status"),
    "stage_transactions": ("merchant_name_resolved", "is_halal_certified"),
    "transaction_dead_letters": ("error_type",),
    "resolve_identities": ("global_user_id",),
    "user_survivorship": PERSON_COLUMNS,
    "dim_unified_users": PERSON_COLUMNS,
    "fct_user_services": ("service_name_canonical", "is_currently_active"),
    "fct_transactions": ("merchant_name", "transaction_amount", "currency_code", "is_halal_certified"),
}

# Columns whose missing values only warn.
EXPECTED = {"stage_bills": "payment_date", "fct_bills": "payment_date", "fct_transactions": "transaction_date_key"}

# The column that names a failing row of the tables without an entry in KEYS.
ROW_NAMES = {**quality.MART_KEYS, "resolve_identities": "user_key", **KEYS}


def declared_rules() -> list[Rule]:
    return [
        *[Rule(table, column, test) for table, column in KEYS.items() for test in (NOT_NULL, UNIQUE)],
        *[Rule(table, column, NOT_NULL) for table, columns in REQUIRED.items() for column in columns],
        *[Rule(table, column, NOT_NULL, severity=WARN) for table, column in EXPECTED.items()],
        Rule("stage_transactions", "currency_code", ACCEPTED_VALUES, values=transactions.ACCEPTED_CURRENCIES),
    ]


def tested_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables under test; those that cost a job are stored once."""
    members = users.members_of(spark, root)
    survived = cut_lineage(users.survivors(members))
    staged_users = users.stage_user_rows(spark, root).select("user_key")
    accepted = cut_lineage(bills.accepted_rows(bills.raw_bills(spark, root)))
    staged_txns = cut_lineage(transactions.stage_transactions(spark, root))
    return {
        "bill_feed": bills.raw_bills(spark, root),
        "txn_feed": transactions.raw_transactions(spark, root),
        "service_catalog": read_feed(spark, root, "service_catalog"),
        "stage_catalog": services.stage_catalog(spark, root),
        "stage_users": staged_users,
        "stage_services": services.stage_services(spark, root),
        "stage_bills": accepted,
        "stage_transactions": staged_txns,
        "transaction_dead_letters": cut_lineage(transactions.dead_letter_rows(transactions.raw_transactions(spark, root))),
        "resolve_identities": members,
        "user_survivorship": survived,
        "dim_unified_users": users.dimension(survived),
        "fct_user_services": services.user_service_facts(spark, root, members=members),
        "fct_bills": bills.bills_fact(bills.current_bills(accepted)),
        "fct_transactions": transactions.transactions_fact(staged_txns.dropDuplicates(["transaction_id"])),
    }


def declared_assertions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Result of every declared test; the failing rows are stored, one folder per test."""
    path = f"{out_dir or new_run_dir(spark, 'declared_assertions')}/test_failures"
    # Only the first user feed promises a readable status, so its rule runs on that feed alone.
    first = users.USER_FEEDS[0]
    first_feed = {"stage_users": users.stage_feed(read_feed(spark, root, first.table), first)}
    suites = [(tested_tables(spark, root), declared_rules()), (first_feed, [Rule("stage_users", "is_active", NOT_NULL)])]
    failures = reduce(DataFrame.unionByName, [failing_rows(tables, rules, ROW_NAMES) for tables, rules in suites])
    return report_of_failures(quality.stored_failures(failures, path), [rule for _, rules in suites for rule in rules])


def feed_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every column of the user and service feeds, to write contracts and spot type drift."""
    feeds = [f.table for f in (*users.USER_FEEDS, *services.SERVICE_FEEDS)]
    return profile_columns({name: read_feed(spark, root, name) for name in feeds})
