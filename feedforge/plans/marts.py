"""The scheduled rebuild: every stored table from the raw feeds, in dependency order."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedforge.operators.quality import (
    ERROR,
    WARN,
    Rule,
    failing_row_counts,
    failing_rows,
    raise_on_errors,
    report_of_failures,
)
from feedforge.operators.semistructured import dead_letters
from feedforge.plans import bills, quality, services, transactions, users
from feedforge.session import cut_lineage, new_run_dir
from feedforge.sources.store import publish, read_published, release, stage

# Marts that refer to another mart can't be published without it.
REFERS_TO = {"fct_user_services": "dim_unified_users"}
VERDICT = "table_name string, row_count bigint, failed_errors bigint, failed_warnings bigint, is_published boolean"


def publish_checked(
    spark: SparkSession,
    frames: dict[str, DataFrame],
    rules: list[Rule],
    out_dir: str,
    as_of: dt.date | None,
    loaded_at: dt.datetime,
    together: bool = False,
) -> DataFrame:
    """Store the marts ``frames``, judge them by ``rules``, and let readers see those without errors.

    Rows are counted against the rules while they are written; the stored rows are read again only for the rules
    that some row breaks and for those that compare rows. The report counts the failing rows found. Failing rows
    and the report are published in any case. A mart with an error, or that refers to one, stays unseen, and readers
    keep its previous version; with ``together`` one error holds all of them back.
    Returns one row per mart as in ``VERDICT``.
    """
    stamped = lambda df: df.withColumns({"_loaded_at": F.lit(loaded_at), "_as_of": F.lit(as_of).cast("date")})
    versions, stored, rows, kept = {}, {}, {}, set()
    for name, frame in frames.items():
        seen, months = Observation(), ()
        if name == "fct_bills":
            # Each task writes a few month folders, and a month is spread over as many tasks as it needs. Dealing bills
            # out by range would do the same, but compute them twice, first to find the ranges.
            months = ("payment_year", "payment_month")
            frame = frame.hint("rebalance", *months)
        counted = frame.observe(seen, F.count("*").alias("rows"), *failing_row_counts([r for r in rules if r.table == name]))
        versions[name] = stage(stamped(counted), f"{out_dir}/{name}", months)
        stored[name] = spark.read.schema(frame.schema).parquet(versions[name])
        counts = seen.get
        rows[name] = counts.pop("rows")
        kept |= {rule for rule, failures in counts.items() if not failures}
    failed = failing_rows(stored, [r for r in rules if r.rule_id not in kept], quality.MART_KEYS)
    failures = quality.stored_failures(stamped(failed), f"{out_dir}/test_failures")
    publish(stamped(report_of_failures(failures, rules)), f"{out_dir}/quality_report")
    found = Counter((r["table_name"], r["status"]) for r in read_published(spark, f"{out_dir}/quality_report").collect())
    broken = {name for name in frames if found[name, ERROR]}
    held = set(frames) if broken and together else broken | {name for name, parent in REFERS_TO.items() if parent in broken}
    for name, version in versions.items():
        if name not in held:
            release(spark, version)
    verdicts = [(name, rows[name], found[name, ERROR], found[name, WARN], name not in held) for name in frames]
    return spark.createDataFrame(verdicts, VERDICT)


def build_marts(
    spark: SparkSession,
    root: str,
    out_dir: str,
    as_of: dt.date = dt.date(2024, 7, 1),
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Rebuild all marts with one ``as_of`` and load time; return (table_name, row_count).

    Each table is published as a new committed version, so readers never see a partial
    table. If an error-severity rule fails, the run fails after storing the failing rows, and
    readers keep the previous marts.
    """
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    parsed = cut_lineage(transactions.parsed_rows(transactions.raw_transactions(spark, root).distinct()))
    frames = quality.mart_frames(spark, root, as_of, parsed)
    verdicts = publish_checked(spark, frames, quality.mart_rules(), out_dir, as_of, loaded_at, together=True)
    raise_on_errors(read_published(spark, f"{out_dir}/quality_report"))
    rejects = bills.reject_rows(bills.raw_bills(spark, root)).withColumn("_loaded_at", F.lit(loaded_at))
    publish(rejects.withColumn("_as_of", F.lit(as_of)), f"{out_dir}/bill_rejects")
    letters = dead_letters(parsed, "transaction_data").select(*transactions.DEAD_LETTER_COLUMNS)
    publish(letters.withColumns({"_detected_at": F.lit(loaded_at), "_as_of": F.lit(as_of)}), f"{out_dir}/transaction_dead_letters")
    counts = verdicts.select("table_name", "row_count")
    for name in ("bill_rejects", "transaction_dead_letters", "quality_report"):
        part = read_published(spark, f"{out_dir}/{name}").agg(F.count("*").alias("row_count"))
        counts = counts.unionByName(part.withColumn("table_name", F.lit(name)))
    return counts


def publish_checked_marts(spark: SparkSession, root: str, out_dir: str | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Build the four marts and publish those that fulfil their quality rules; return the verdict on each."""
    base = out_dir or new_run_dir(spark, "publish_checked_marts")
    frames = quality.mart_frames(spark, root, as_of)
    return publish_checked(spark, frames, quality.mart_rules(), base, as_of, dt.datetime.now(dt.timezone.utc))


def refresh_reports(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the marts once, then refresh every report from the stored marts.

    The marts are offered to SQL in this session under their names. Returns the row count of each
    stored report.
    """
    base = out_dir or new_run_dir(spark, "refresh_reports")
    loaded_at = dt.datetime.now(dt.timezone.utc)
    members = users.members_of(spark, root)
    dim = users.build_unified_users(spark, root, f"{base}/dim_unified_users", loaded_at=loaded_at, members=members)
    services.build_user_services(spark, root, f"{base}/fct_user_services", dim, loaded_at=loaded_at, members=members)
    bills.build_bills(spark, root, base, loaded_at=loaded_at)
    transactions.build_transactions(spark, root, base, loaded_at=loaded_at)
    marts = {}
    for name in ("dim_unified_users", "fct_user_services", "fct_bills", "fct_transactions", "transaction_dead_letters"):
        marts[name] = read_published(spark, f"{base}/{name}")
        marts[name].createOrReplaceTempView(name)
    people, payments, sales = marts["dim_unified_users"], marts["fct_bills"], marts["fct_transactions"]
    reports = {
        "source_participation": users.source_participation_from(people),
        "multi_source_users": users.multi_source_users_from(people),
        "active_user_services": services.active_user_services_from(people, marts["fct_user_services"]),
        "daily_payment_summary": bills.daily_payment_summary_from(payments),
        "payment_status_distribution": bills.payment_status_distribution_from(payments),
        "bills_by_reference": bills.bills_by_reference_from(payments),
        "merchant_certification_summary": transactions.merchant_certification_summary_from(sales),
        "payment_method_certification": transactions.payment_method_certification_from(sales),
        "certificate_expiry_monitor": transactions.certificate_expiry_monitor_from(sales),
        "hourly_transaction_patterns": transactions.hourly_transaction_patterns_from(sales),
        "dead_letter_report": transactions.dead_letter_report_from(marts["transaction_dead_letters"]),
    }
    counts = []
    for name, report in reports.items():
        seen = Observation()
        counted = report.observe(seen, F.count("*").alias("rows"))
        publish(counted.withColumn("_loaded_at", F.lit(loaded_at)), f"{base}/reports/{name}")
        counts.append((name, seen.get["rows"]))
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


def build_all_marts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Entry point of the scheduled run; returns what it wrote."""
    return build_marts(spark, root, out_dir or new_run_dir(spark, "build_all_marts"))
