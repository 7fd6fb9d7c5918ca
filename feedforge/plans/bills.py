"""Billing: enforce the bill type contract, keep the latest version, derive the fact.

Flow: bill extract -> ``stage_bill_rows`` (contract) -> accepted / rejected ->
``current_bills`` (latest version per bill) -> ``bills_fact`` -> reports. No step needs
a shuffle except the latest-version aggregation and the report aggregations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedforge.functions.calendar import date_parts, days_between
from feedforge.functions.casts import digits_to_long, numeric_text_to_double
from feedforge.functions.text import strip_ws
from feedforge.functions.times import LOCAL_ZONE, instant_to_local, to_local_time
from feedforge.operators.contracts import Contract, Field, apply_contract, split_accepted
from feedforge.operators.quality import (
    ACCEPTED_VALUES,
    EXPRESSION,
    NOT_NULL,
    UNIQUE,
    WARN,
    Rule,
    checks_table,
    quality_report,
    raise_on_errors,
)
from feedforge.operators.upsert import latest_per_key, upsert_latest
from feedforge.operators.windows import with_middle
from feedforge.session import cut_lineage, new_run_dir
from feedforge.sources.drifted import is_all_text, read_under_contract
from feedforge.sources.feeds import feed_path, read_feed
from feedforge.sources.store import publish, read_published

RAW_BILL_COLUMNS = [
    "bill_id", "billing_system_reference_no", "customer_id", "payment_date", "amount", "vat",
    "total_amount", "currency", "status", "created_at", "extracted_at",
]
CURRENT_BILL_COLUMNS = [
    "bill_id", "billing_system_reference_no", "customer_id", "payment_date", "amount", "vat",
    "total_amount", "currency_code", "payment_status", "created_at", "extracted_at",
]
FACT_COLUMNS = [
    "bill_id", "billing_system_reference_no", "customer_id", "payment_date", "amount", "vat",
    "total_amount", "currency_code", "payment_status", "created_at", "vat_percentage",
    "payment_date_key", "payment_year", "payment_month", "payment_day", "payment_day_of_week",
    "days_to_payment", "is_paid", "is_failed", "is_pending",
]

# Accepted currency codes and bill statuses.
ACCEPTED_CURRENCIES = ("SAR", "USD", "EUR")
ACCEPTED_STATUSES = ("paid", "pending", "failed", "cancelled")

DEFAULT_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def _as_long(c: Column, t: T.DataType) -> Column:
    if isinstance(t, T.StringType):
        return digits_to_long(c)
    if isinstance(t, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast("bigint")
    if isinstance(t, T.DecimalType) and t.scale == 0:
        return c.try_cast("bigint")
    return F.lit(None).cast("bigint")


def _as_double(c: Column, t: T.DataType) -> Column:
    if isinstance(t, T.StringType):
        return numeric_text_to_double(c)
    if isinstance(t, T.NumericType):
        return c.cast("double")
    return F.lit(None).cast("double")


def _as_text(c: Column, t: T.DataType) -> Column:
    return c.cast("string")


def _as_local_time(zone: str, source_zone: str):
    def parse(c: Column, t: T.DataType) -> Column:
        if isinstance(t, T.TimestampType):
            return instant_to_local(c, zone)
        if isinstance(t, T.TimestampNTZType):
            return F.convert_timezone(F.lit(source_zone), F.lit(zone), c)
        return to_local_time(c, zone, source_zone)

    return parse


def _upper_trimmed(c: Column, t: T.DataType) -> Column:
    return F.upper(strip_ws(c.cast("string")))


def _lower_trimmed(c: Column, t: T.DataType) -> Column:
    return F.lower(strip_ws(c.cast("string")))


def _instant(c: Column, t: T.DataType) -> Column:
    return c.cast("timestamp")


def bill_contract(zone: str = LOCAL_ZONE, source_zone: str = "UTC") -> Contract:
    """The bill contract: typed columns in order, with the reject reason of required ones."""
    local = _as_local_time(zone, source_zone)
    return Contract(
        fields=(
            Field("bill_id", "bill_id", _as_long, "bill_id"),
            Field("billing_system_reference_no", "billing_system_reference_no", _as_text, "reference_no"),
            Field("customer_id", "customer_id", _as_text),
            Field("payment_date", "payment_date", local, "payment_date"),
            Field("amount", "amount", _as_double, "amount"),
            Field("vat", "vat", _as_double, "vat"),
            Field("total_amount", "total_amount", _as_double),
            Field("currency", "currency_code", _upper_trimmed),
            Field("status", "payment_status", _lower_trimmed),
            Field("created_at", "created_at", local),
            Field("extracted_at", "extracted_at", _instant),
        )
    )


BILL_CONTRACT = bill_contract()

# Version order among rows of one bill: latest extraction wins, then these tie-breakers.
VERSION_ORDER = [
    "extracted_at", "created_at", "payment_status", "total_amount", "currency_code",
    "payment_date", "amount", "vat", "customer_id", "billing_system_reference_no",
]


def stage_bill_rows(raw: DataFrame, contract: Contract = BILL_CONTRACT) -> DataFrame:
    """Every raw row through the contract (repeats kept)."""
    return apply_contract(raw, contract)


def reject_rows(raw: DataFrame, contract: Contract = BILL_CONTRACT) -> DataFrame:
    """Distinct raw rows failing the contract, with their original text and reasons."""
    with_raw = raw.distinct().withColumn("_raw", F.struct(*[F.col(c) for c in raw.columns]))
    typed = apply_contract(
        with_raw, Contract(fields=contract.fields, sentinels=contract.sentinels, extra=("_raw",))
    )
    return typed.filter(~F.col("is_valid_record")).select(
        F.col("_raw.bill_id").alias("bill_id"),
        F.col("_raw.billing_system_reference_no").alias("billing_system_reference_no"),
        F.col("_raw.payment_date").alias("payment_date"),
        F.col("_raw.amount").alias("amount"),
        F.col("_raw.vat").alias("vat"),
        F.col("_raw.extracted_at").alias("extracted_at"),
        "reject_reasons",
    )


def accepted_rows(raw: DataFrame, contract: Contract = BILL_CONTRACT) -> DataFrame:
    accepted, _ = split_accepted(apply_contract(raw, contract), contract)
    return accepted


def version_order() -> list[Column]:
    return [F.col(c) for c in VERSION_ORDER]


def current_bills(accepted: DataFrame) -> DataFrame:
    """The latest valid version of every bill."""
    return latest_per_key(accepted.select(*CURRENT_BILL_COLUMNS), ["bill_id"], version_order())


def bills_fact(current: DataFrame) -> DataFrame:
    """VAT rate, local calendar keys, days to payment and status flags per current bill."""
    pay_key = F.to_date("payment_date")
    status = F.col("payment_status")
    flags = {
        name: F.when(status == value, 1).otherwise(0).cast("bigint")
        for name, value in (("is_paid", "paid"), ("is_failed", "failed"), ("is_pending", "pending"))
    }
    return current.select(
        *CURRENT_BILL_COLUMNS[:-1],
        F.round(F.try_divide(F.col("vat"), F.col("amount")) * 100, 2).alias("vat_percentage"),
        pay_key.alias("payment_date_key"),
        *[c.alias(n) for n, c in date_parts(F.col("payment_date"), "payment").items()],
        F.dayofweek("payment_date").cast("bigint").alias("payment_day_of_week"),
        days_between(F.col("payment_date"), F.col("created_at")).alias("days_to_payment"),
        *[c.alias(n) for n, c in flags.items()],
    )


def bill_rules() -> list[Rule]:
    """Rules on the bills fact; the currency rule only warns."""
    t = "fct_bills"
    return [
        Rule(t, "bill_id", NOT_NULL),
        Rule(t, "bill_id", UNIQUE),
        Rule(t, "currency_code", ACCEPTED_VALUES, severity=WARN, values=ACCEPTED_CURRENCIES),
        Rule(t, "payment_status", ACCEPTED_VALUES, values=ACCEPTED_STATUSES),
        Rule(t, "amount", EXPRESSION, predicate=F.col("amount") >= 0, name="bills_amount_nonneg"),
        Rule(t, "vat", EXPRESSION, predicate=F.col("vat") >= 0, name="bills_vat_nonneg"),
        Rule(t, "total_amount", EXPRESSION, predicate=F.col("total_amount") >= F.col("amount"), name="bills_total_ge_amount"),
    ]


# ---------------------------------------------------------------------------------------
# Jobs and reports over the raw feeds in ``root``.
# ---------------------------------------------------------------------------------------


def raw_bills(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "bill_feed")


def stage_bills(spark: SparkSession, root: str) -> DataFrame:
    """The bill extract through the type contract, with validity flag and reasons."""
    return stage_bill_rows(raw_bills(spark, root))


def bill_rejects(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine of rejected bill rows, written to the quarantine table."""
    table = f"{out_dir or new_run_dir(spark, 'bill_rejects')}/bill_rejects"
    publish(reject_rows(raw_bills(spark, root)), table)
    return read_published(spark, table)


def bill_upsert_latest(
    spark: SparkSession,
    root: str,
    cutoff: dt.datetime = DEFAULT_CUTOFF,
    full_refresh: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Snapshot of rows extracted before ``cutoff``, then the later rows applied as changes.

    The new snapshot goes to a new folder; the earlier one is never overwritten. With
    ``full_refresh`` the whole table is rebuilt from all rows at once.
    """
    base = out_dir or new_run_dir(spark, "bill_upsert_latest")
    accepted = accepted_rows(raw_bills(spark, root)).select(*CURRENT_BILL_COLUMNS)
    cut = F.lit(cutoff).cast("timestamp")
    if full_refresh:
        publish(current_bills(accepted), f"{base}/current")
        return read_published(spark, f"{base}/current")
    publish(current_bills(accepted.filter(F.col("extracted_at") < cut)), f"{base}/snapshot")
    snapshot = read_published(spark, f"{base}/snapshot")
    changes = accepted.filter(F.col("extracted_at") >= cut)
    publish(upsert_latest(snapshot, changes, ["bill_id"], version_order()), f"{base}/current")
    return read_published(spark, f"{base}/current")


def fact_bills(spark: SparkSession, root: str) -> DataFrame:
    """The bills fact as a lazy DataFrame (not stored)."""
    return bills_fact(current_bills(accepted_rows(raw_bills(spark, root))))


def build_bills(
    spark: SparkSession,
    root: str,
    out_dir: str,
    as_of: dt.date | None = None,
    loaded_at: dt.datetime | None = None,
    enforce: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Whole billing job: quarantine, stored fact (by payment year and month), quality report.

    With ``enforce``, a broken error rule fails the job before the fact is published.
    """
    raw = raw_bills(spark, root)
    stamp = F.lit(loaded_at) if loaded_at else F.current_timestamp()
    rejects = reject_rows(raw).withColumn("_loaded_at", stamp).withColumn("_as_of", F.lit(as_of).cast("date"))
    publish(rejects, f"{out_dir}/bill_rejects")
    fact = cut_lineage(bills_fact(current_bills(accepted_rows(raw))))
    report = quality_report({"fct_bills": fact}, bill_rules())
    if enforce:
        raise_on_errors(report)
    stored = fact.withColumn("_loaded_at", stamp).withColumn("_as_of", F.lit(as_of).cast("date"))
    # Each task writes a few month folders, and a month is spread over as many tasks as it needs. Dealing bills
    # out by range would do the same, but read them twice, first to find the ranges.
    months = ("payment_year", "payment_month")
    publish(stored.hint("rebalance", *months), f"{out_dir}/fct_bills", partition_by=months)
    return fact, report


def fct_bills(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole billing job; returns the stored fact."""
    base = out_dir or new_run_dir(spark, "fct_bills")
    build_bills(spark, root, base)
    stored = read_published(spark, f"{base}/fct_bills")
    return stored.select(
        *[F.col(c).cast("bigint").alias(c) if c in ("payment_year", "payment_month") else F.col(c) for c in FACT_COLUMNS]
    )


def bill_amount_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Bills whose total is not amount plus VAT, or whose VAT rate is not 15 percent."""
    fact = fact_bills(spark, root)
    diff = F.col("total_amount") - F.col("amount") - F.col("vat")
    return fact.filter(
        F.col("total_amount").isNull()
        | (F.abs(diff) > 0.005)
        | (F.col("vat_percentage").isNotNull() & (F.col("vat_percentage") != 15.0))
    ).select("bill_id", "amount", "vat", "total_amount", "vat_percentage", diff.alias("difference"))


def daily_payment_summary_from(fact: DataFrame) -> DataFrame:
    """Daily totals per currency, newest date first."""
    return (
        fact.groupBy("payment_date_key", "currency_code")
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("amount").alias("total_amount"),
            F.sum("vat").alias("total_vat"),
            F.sum("total_amount").alias("grand_total"),
            F.avg("vat_percentage").alias("avg_vat_percentage"),
            F.sum("is_paid").alias("paid_count"),
            F.sum("is_failed").alias("failed_count"),
            F.sum("is_pending").alias("pending_count"),
        )
        .orderBy(F.col("payment_date_key").desc())
    )


def daily_payment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals per currency, newest date first."""
    return daily_payment_summary_from(fact_bills(spark, root))


def payment_status_distribution_from(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy("payment_status")
        .agg(
            F.count("*").alias("bill_count"),
            F.sum("total_amount").alias("total_amount"),
            F.avg("total_amount").alias("avg_amount"),
            F.min("total_amount").alias("min_amount"),
            F.max("total_amount").alias("max_amount"),
        )
        .orderBy(F.col("total_amount").desc())
    )


def payment_status_distribution(spark: SparkSession, root: str) -> DataFrame:
    return payment_status_distribution_from(fact_bills(spark, root))


def bills_by_reference_from(fact: DataFrame, prefix: str = "REF-") -> DataFrame:
    """Bills whose reference starts with ``prefix`` (case-sensitive), newest payment first."""
    return (
        fact.filter(F.col("billing_system_reference_no").startswith(prefix))
        .select("bill_id", "billing_system_reference_no", "customer_id", "payment_date", "total_amount", "payment_status")
        .orderBy(F.col("payment_date").desc())
    )


def bills_by_reference(spark: SparkSession, root: str, prefix: str = "REF-") -> DataFrame:
    """Bills whose reference starts with ``prefix`` (case-sensitive), newest payment first."""
    return bills_by_reference_from(fact_bills(spark, root), prefix)


def bills_by_status(spark: SparkSession, root: str) -> DataFrame:
    return fact_bills(spark, root).groupBy("payment_status").agg(
        F.count("*").alias("bill_count"), F.sum("total_amount").alias("total")
    )


def customer_monthly_billing(spark: SparkSession, root: str) -> DataFrame:
    """Per customer and payment month: bills, paid amount, failures and currencies."""
    fact = fact_bills(spark, root).filter(F.col("payment_date_key").isNotNull())
    currencies = F.array_sort(F.collect_set("currency_code"))
    return fact.groupBy("customer_id", "payment_year", "payment_month").agg(
        F.count("*").alias("bill_count"),
        F.coalesce(F.sum(F.when(F.col("is_paid") == 1, F.col("total_amount"))), F.lit(0.0)).alias("paid_total"),
        F.sum("is_failed").alias("failed_count"),
        F.when(F.size(currencies) > 0, F.array_join(currencies, ",")).alias("currencies"),
    )


def redelivered_bill_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct extract rows delivered two or more times."""
    raw = raw_bills(spark, root)
    return (
        raw.groupBy(*raw.columns)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("bill_id", "extracted_at", "customer_id", "status", "copies")
    )


def read_drifted_bills(spark: SparkSession, root: str) -> DataFrame:
    """Text and typed bill exports read per physical schema, under one contract."""
    paths = [feed_path(root, "bill_feed"), feed_path(root, "bill_feed_typed")]

    def typed(df: DataFrame) -> DataFrame:
        return accepted_rows(df).select(*CURRENT_BILL_COLUMNS)

    def origin(schema: T.StructType) -> str:
        return "text" if is_all_text(schema, ("extracted_at",)) else "typed"

    return read_under_contract(spark, paths, typed, origin)


def reconcile_bills(spark: SparkSession, root: str) -> DataFrame:
    """Every bill row accounted for: accepted plus rejected distinct rows equal the input."""
    raw = raw_bills(spark, root)
    distinct_raw = raw.distinct()
    staged = stage_bill_rows(distinct_raw)
    accepted = staged.filter(F.col("is_valid_record"))
    fact = bills_fact(current_bills(accepted.drop("is_valid_record", "reject_reasons")))
    source_ids = accepted.select(F.col("bill_id").alias("_src")).distinct()
    values = {
        "input_rows": raw.agg(F.count("*").alias("v")),
        "distinct_rows": distinct_raw.agg(F.count("*").alias("v")),
        "valid_rows": staged.agg(F.count_if(F.col("is_valid_record")).alias("v")),
        "rejected_rows": staged.agg(F.count_if(~F.col("is_valid_record")).alias("v")),
        "distinct_valid_bill_ids": accepted.agg(F.count_distinct("bill_id").alias("v")),
        "fact_rows": fact.agg(F.count("*").alias("v")),
        "fact_without_source": fact.join(source_ids, F.col("bill_id") == F.col("_src"), "left_anti").agg(
            F.count("*").alias("v")
        ),
    }
    balance = F.col("valid_rows") + F.col("rejected_rows") == F.col("distinct_rows")
    facts = F.col("fact_rows") == F.col("distinct_valid_bill_ids")
    rules = {
        "distinct_rows": balance,
        "valid_rows": balance,
        "rejected_rows": balance,
        "distinct_valid_bill_ids": facts,
        "fact_rows": facts,
        "fact_without_source": F.col("fact_without_source") == 0,
    }
    return checks_table(values, rules)


# ---------------------------------------------------------------------------------------
# Expected results in SQL (DuckDB, the raw tables registered as views under their names)
# stating what the billing queries return; the tests compare the Spark jobs with it.
# ---------------------------------------------------------------------------------------

_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
_SENTINEL = "CASE WHEN lower(" + _TRIM + ") IN ('', 'null', '0000-00-00') THEN NULL ELSE {c} END"
_LOCAL_TIME = (
    "CASE WHEN regexp_matches({s}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,9}})?$')"
    " THEN timezone('Asia/Riyadh', timezone('UTC', try_cast({s} AS TIMESTAMP)))"
    " WHEN regexp_matches({s}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,9}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})$')"
    " THEN timezone('Asia/Riyadh', try_cast({s} AS TIMESTAMPTZ))"
    " WHEN regexp_matches({s}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN CAST(try_cast({s} AS DATE) AS TIMESTAMP) END"
)
_NUMBER = "CASE WHEN regexp_matches({s}, '^-?[0-9]+(\\.[0-9]+)?$') THEN try_cast({s} AS DOUBLE) END"


def _t(col: str) -> str:
    return _TRIM.format(c=col)


def _staged_bills_sql(source: str, raw: bool = False) -> str:
    text_cols = ["bill_id", "billing_system_reference_no", "customer_id", "payment_date", "amount", "vat",
                 "total_amount", "currency", "status", "created_at"]
    keep_raw = (", " + ", ".join(f"{c} AS raw_{c}" for c in RAW_BILL_COLUMNS)) if raw else ""
    pass_raw = (", " + ", ".join(f"raw_{c}" for c in RAW_BILL_COLUMNS)) if raw else ""
    return (
        "WITH n AS (SELECT "
        + ", ".join(f"{_SENTINEL.format(c=c)} AS {c}" for c in text_cols)
        + f", extracted_at{keep_raw} FROM {source}), "
        "s AS (SELECT "
        f"CASE WHEN regexp_matches({_t('bill_id')}, '^[0-9]+$') THEN try_cast({_t('bill_id')} AS BIGINT) END AS bill_id, "
        "billing_system_reference_no, customer_id, "
        f"{_LOCAL_TIME.format(s=_t('payment_date'))} AS payment_date, "
        f"{_NUMBER.format(s=_t('amount'))} AS amount, "
        f"{_NUMBER.format(s=_t('vat'))} AS vat, "
        f"{_NUMBER.format(s=_t('total_amount'))} AS total_amount, "
        f"upper({_t('currency')}) AS currency_code, "
        f"lower({_t('status')}) AS payment_status, "
        f"{_LOCAL_TIME.format(s=_t('created_at'))} AS created_at, "
        f"extracted_at{pass_raw} FROM n) "
        "SELECT bill_id, billing_system_reference_no, customer_id, payment_date, amount, vat, total_amount, "
        "currency_code, payment_status, created_at, extracted_at, len(reject_reasons) = 0 AS is_valid_record, "
        f"reject_reasons{pass_raw} FROM (SELECT *, list_sort(list_filter(["
        "CASE WHEN amount IS NULL THEN 'amount' END, CASE WHEN bill_id IS NULL THEN 'bill_id' END, "
        "CASE WHEN payment_date IS NULL THEN 'payment_date' END, "
        "CASE WHEN billing_system_reference_no IS NULL THEN 'reference_no' END, "
        "CASE WHEN vat IS NULL THEN 'vat' END], lambda x: x IS NOT NULL)) AS reject_reasons FROM s)"
    )


STAGED_BILLS_SQL = _staged_bills_sql("bill_feed")

BILLS_FACT_SQL = (
    f"WITH staged AS ({STAGED_BILLS_SQL}), "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY bill_id ORDER BY "
    + ", ".join(f"{c} DESC NULLS LAST" for c in VERSION_ORDER)
    + ") AS rn FROM staged WHERE is_valid_record) "
    "SELECT bill_id, billing_system_reference_no, customer_id, payment_date, amount, vat, total_amount, "
    "currency_code, payment_status, created_at, "
    "CASE WHEN amount = 0 THEN NULL ELSE round(vat / amount * 100, 2) END AS vat_percentage, "
    "CAST(payment_date AS DATE) AS payment_date_key, "
    "CAST(year(payment_date) AS BIGINT) AS payment_year, CAST(month(payment_date) AS BIGINT) AS payment_month, "
    "CAST(day(payment_date) AS BIGINT) AS payment_day, CAST(dayofweek(payment_date) + 1 AS BIGINT) AS payment_day_of_week, "
    "CAST(date_diff('day', CAST(created_at AS DATE), CAST(payment_date AS DATE)) AS BIGINT) AS days_to_payment, "
    "CAST(CASE WHEN payment_status = 'paid' THEN 1 ELSE 0 END AS BIGINT) AS is_paid, "
    "CAST(CASE WHEN payment_status = 'failed' THEN 1 ELSE 0 END AS BIGINT) AS is_failed, "
    "CAST(CASE WHEN payment_status = 'pending' THEN 1 ELSE 0 END AS BIGINT) AS is_pending "
    "FROM ranked WHERE rn = 1"
)

DAILY_PAYMENT_SUMMARY_SQL = (
    f"WITH fact AS ({BILLS_FACT_SQL}) "
    "SELECT payment_date_key, currency_code, count(*) AS transaction_count, sum(amount) AS total_amount, "
    "sum(vat) AS total_vat, sum(total_amount) AS grand_total, avg(vat_percentage) AS avg_vat_percentage, "
    "CAST(sum(is_paid) AS BIGINT) AS paid_count, CAST(sum(is_failed) AS BIGINT) AS failed_count, "
    "CAST(sum(is_pending) AS BIGINT) AS pending_count FROM fact GROUP BY payment_date_key, currency_code"
)

PAYMENT_STATUS_DISTRIBUTION_SQL = (
    f"WITH fact AS ({BILLS_FACT_SQL}) "
    "SELECT payment_status, count(*) AS bill_count, sum(total_amount) AS total_amount, avg(total_amount) AS avg_amount, "
    "min(total_amount) AS min_amount, max(total_amount) AS max_amount FROM fact GROUP BY payment_status"
)

BILLS_BY_STATUS_SQL = (
    f"WITH fact AS ({BILLS_FACT_SQL}) "
    "SELECT payment_status, count(*) AS bill_count, sum(total_amount) AS total FROM fact GROUP BY payment_status"
)

REDELIVERED_BILL_ROWS_SQL = (
    "SELECT bill_id, extracted_at, customer_id, status, count(*) AS copies FROM bill_feed GROUP BY "
    + ", ".join(RAW_BILL_COLUMNS)
    + " HAVING count(*) >= 2"
)

CURRENT_BILLS_SQL = (
    f"WITH staged AS ({STAGED_BILLS_SQL}), "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY bill_id ORDER BY "
    + ", ".join(f"{c} DESC NULLS LAST" for c in VERSION_ORDER)
    + ") AS rn FROM staged WHERE is_valid_record) SELECT "
    + ", ".join(CURRENT_BILL_COLUMNS)
    + " FROM ranked WHERE rn = 1"
)

BILL_AMOUNT_MISMATCH_SQL = (
    f"WITH fact AS ({BILLS_FACT_SQL}) "
    "SELECT bill_id, amount, vat, total_amount, vat_percentage, total_amount - amount - vat AS difference FROM fact "
    "WHERE total_amount IS NULL OR abs(total_amount - amount - vat) > 0.005 "
    "OR (vat_percentage IS NOT NULL AND vat_percentage <> 15.0)"
)

BILLS_BY_REFERENCE_SQL = (
    f"WITH fact AS ({BILLS_FACT_SQL}) "
    "SELECT bill_id, billing_system_reference_no, customer_id, payment_date, total_amount, payment_status "
    "FROM fact WHERE starts_with(billing_system_reference_no, 'REF-')"
)

CUSTOMER_MONTHLY_BILLING_SQL = (
    f"WITH fact AS ({BILLS_FACT_SQL}) "
    "SELECT customer_id, payment_year, payment_month, count(*) AS bill_count, "
    "coalesce(sum(CASE WHEN is_paid = 1 THEN total_amount END), 0.0) AS paid_total, "
    "CAST(sum(is_failed) AS BIGINT) AS failed_count, "
    "CASE WHEN count(currency_code) > 0 THEN array_to_string(list_sort(list_distinct(list(currency_code))), ',') END AS currencies "
    "FROM fact WHERE payment_date_key IS NOT NULL GROUP BY customer_id, payment_year, payment_month"
)

BILL_REJECTS_SQL = (
    f"WITH staged AS ({_staged_bills_sql('(SELECT DISTINCT * FROM bill_feed)', raw=True)}) "
    "SELECT raw_bill_id AS bill_id, raw_billing_system_reference_no AS billing_system_reference_no, "
    "raw_payment_date AS payment_date, raw_amount AS amount, raw_vat AS vat, raw_extracted_at AS extracted_at, "
    "reject_reasons FROM staged WHERE NOT is_valid_record"
)


def bill_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Per bill: how many distinct valid versions arrived and the status sequence.

    One row per bill_id among valid staged rows (exact redeliveries once): versions,
    first_extracted_at, last_extracted_at, statuses (the payment_status of each version
    in extraction order, joined by '>'), final_status (that of the current version).
    A long pending-to-paid gap measures settlement delay at the gateway.
    """
    accepted = accepted_rows(raw_bills(spark, root).distinct()).select(*CURRENT_BILL_COLUMNS)
    ordered = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in VERSION_ORDER])))
    return accepted.groupBy("bill_id").agg(
        F.count("*").alias("versions"),
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("last_extracted_at"),
        F.array_join(F.transform(ordered, lambda v: F.coalesce(v["payment_status"], F.lit("null"))), ">").alias("statuses"),
        F.max_by("payment_status", F.struct(*[F.col(c) for c in VERSION_ORDER])).alias("final_status"),
    )


def settlement_delay_by_currency(spark: SparkSession, root: str) -> DataFrame:
    """Hours from a bill's first pending version to its next paid one, per currency and settlement month."""
    versions = accepted_rows(raw_bills(spark, root)).select("bill_id", "payment_status", "currency_code", "extracted_at")
    start = versions.filter(F.col("payment_status") == "pending").groupBy("bill_id").agg(F.min("extracted_at").alias("start"))
    paid = versions.filter(F.col("payment_status") == "paid").join(start, "bill_id").filter(F.col("extracted_at") >= F.col("start"))
    first = F.min(F.struct("extracted_at", F.col("currency_code").isNull().alias("lacking"), "currency_code"))
    settled = paid.groupBy("bill_id", "start").agg(first.alias("paid")).select(
        "bill_id",
        "paid.currency_code",
        F.trunc(instant_to_local(F.col("paid.extracted_at"), LOCAL_ZONE).cast("date"), "month").alias("settlement_month"),
        ((F.unix_micros("paid.extracted_at") - F.unix_micros("start")) / 3.6e9).alias("hours"),
    )
    keys = ["currency_code", "settlement_month"]
    marked = with_middle(settled, keys, [F.col("hours"), F.col("bill_id")])
    return marked.groupBy(*keys).agg(
        F.count("*").alias("settled_bills"),
        F.avg("hours").alias("avg_hours"),
        F.avg(F.when(F.col("is_middle"), F.col("hours"))).alias("median_hours"),
        F.max("hours").alias("max_hours"),
    )
