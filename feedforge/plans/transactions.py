"""Certified-merchant transactions: validate the JSON column, flatten it, dead-letter the rest.

Flow: txn feed -> ``parse_column`` (one strict parse per row) -> ``flatten`` of ten
whitelisted paths -> staged rows -> valid rows become the fact, invalid rows the
dead-letter table. No step shuffles except the de-duplication of redelivered rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.functions.calendar import date_parts, days_between
from feedforge.functions.json import (
    DEAD_LETTER_TYPES,
    json_date,
    json_exact_decimal,
    json_local_time,
    json_number,
    json_text,
    json_true,
)
from feedforge.functions.text import nfkc, spelling_key, strip_ws
from feedforge.functions.times import LOCAL_ZONE, whole_units_between
from feedforge.operators.quality import ACCEPTED_VALUES, EXPRESSION, NOT_NULL, UNIQUE, WARN, Rule, checks_table, quality_report, raise_on_errors
from feedforge.operators.renames import propose_renames
from feedforge.operators.semistructured import JsonField, dead_letters, flatten, key_registry, parse_column
from feedforge.session import cut_lineage, new_run_dir
from feedforge.sources.feeds import read_feed
from feedforge.sources.store import publish, read_published, release, stage

DEFAULT_AS_OF = dt.date(2024, 7, 1)

# Accepted currency codes.
ACCEPTED_CURRENCIES = ("SAR", "USD", "EUR")


def _local(doc: Column, path: str) -> Column:
    return json_local_time(doc, path, LOCAL_ZONE)


def _upper_text(doc: Column, path: str) -> Column:
    return F.upper(json_text(doc, path))


# Whitelisted paths of the transaction document and the typed column each one fills.
TRANSACTION_FIELDS = [
    JsonField("merchant_id", "$.merchant.id", json_text),
    JsonField("_merchant_name_json", "$.merchant.name", json_text),
    JsonField("merchant_category", "$.merchant.category", json_text),
    JsonField("transaction_amount", "$.transaction.amount.value", json_number),
    JsonField("currency_code", "$.transaction.amount.currency", _upper_text),
    JsonField("transaction_timestamp", "$.transaction.timestamp", _local),
    JsonField("payment_method", "$.transaction.payment_method", json_text),
    JsonField("is_halal_certified", "$.certification.halal_certified", json_true),
    JsonField("certificate_id", "$.certification.certificate_id", json_text),
    JsonField("certificate_expiry_date", "$.certification.expiry_date", json_date),
]
WHITELISTED_PATHS = [f.path for f in TRANSACTION_FIELDS]

# Renamed keys accepted for a canonical path, tried in order after it.
MERCHANT_ID_ALIASES = ("$.merchant.merchant_id",)

STAGED_COLUMNS = [
    "transaction_id", "merchant_name", "is_valid_json", "merchant_id", "merchant_name_resolved",
    "merchant_category", "transaction_amount", "currency_code", "transaction_timestamp",
    "payment_method", "is_halal_certified", "certificate_id", "certificate_expiry_date",
    "created_at", "json_raw",
]
FACT_COLUMNS = [
    "transaction_id", "merchant_id", "merchant_name", "merchant_category", "transaction_amount",
    "currency_code", "transaction_timestamp", "payment_method", "is_halal_certified",
    "certificate_id", "certificate_expiry_date", "is_certificate_valid",
    "days_until_certificate_expiry", "transaction_date_key", "transaction_year",
    "transaction_month", "transaction_day", "transaction_hour", "created_at",
]
DEAD_LETTER_COLUMNS = ["transaction_id", "merchant_name", "transaction_data", "created_at", "error_type", "error_message"]


def parsed_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with ``is_valid_json`` and the parsed document ``_doc``."""
    return parse_column(raw, "transaction_data")


def staged_from_parsed(parsed: DataFrame) -> DataFrame:
    flat = flatten(parsed, TRANSACTION_FIELDS)
    return flat.select(
        "transaction_id",
        "merchant_name",
        "is_valid_json",
        "merchant_id",
        F.coalesce(F.col("_merchant_name_json"), F.col("merchant_name")).alias("merchant_name_resolved"),
        "merchant_category",
        "transaction_amount",
        "currency_code",
        "transaction_timestamp",
        "payment_method",
        "is_halal_certified",
        "certificate_id",
        "certificate_expiry_date",
        F.col("created_at").try_cast("timestamp_ntz").alias("created_at"),
        F.col("transaction_data").alias("json_raw"),
    )


def stage_transaction_rows(raw: DataFrame) -> DataFrame:
    """Every raw row validated and flattened (repeats kept; invalid rows flagged)."""
    return staged_from_parsed(parsed_rows(raw))


def certificate_status(expiry: Column, as_of: dt.date) -> tuple[Column, Column]:
    """(valid on ``as_of``, signed days left); both NULL without an expiry."""
    return expiry >= F.lit(as_of), days_between(expiry, F.lit(as_of))


def transactions_fact(staged: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Valid staged rows with certificate validity and local calendar keys."""
    valid, days_left = certificate_status(F.col("certificate_expiry_date"), as_of)
    ts = F.col("transaction_timestamp")
    return staged.filter(F.col("is_valid_json")).select(
        "transaction_id",
        "merchant_id",
        F.col("merchant_name_resolved").alias("merchant_name"),
        "merchant_category",
        "transaction_amount",
        "currency_code",
        "transaction_timestamp",
        "payment_method",
        "is_halal_certified",
        "certificate_id",
        "certificate_expiry_date",
        valid.alias("is_certificate_valid"),
        days_left.alias("days_until_certificate_expiry"),
        F.to_date(ts).alias("transaction_date_key"),
        *[c.alias(n) for n, c in date_parts(ts, "transaction").items()],
        F.hour(ts).cast("bigint").alias("transaction_hour"),
        "created_at",
    )


def fact_of(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The fact of raw rows in which equal transaction ids are redelivered copies.

    Copies are dropped after flattening: only the columns that a report uses are shuffled, never
    the documents, and filters on flattened columns stay above that step, so each document is
    parsed once.
    """
    return transactions_fact(stage_transaction_rows(raw).dropDuplicates(["transaction_id"]), as_of)


def dead_letter_rows(raw: DataFrame) -> DataFrame:
    """Distinct invalid raw rows with their original text and error type."""
    return dead_letters(parsed_rows(raw.distinct()), "transaction_data").select(*DEAD_LETTER_COLUMNS)


def transaction_rules() -> list[Rule]:
    t = "fct_transactions"
    return [
        Rule(t, "transaction_id", NOT_NULL),
        Rule(t, "transaction_id", UNIQUE),
        Rule(t, "transaction_timestamp", NOT_NULL, severity=WARN),
        Rule(t, "transaction_amount", EXPRESSION, severity=WARN, predicate=F.col("transaction_amount") > 0, name="txn_amount_positive"),
    ]


# ---------------------------------------------------------------------------------------
# Jobs and reports over the raw feeds in ``root``.
# ---------------------------------------------------------------------------------------


def raw_transactions(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "txn_feed")


def stage_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction validated and flattened into typed columns."""
    return stage_transaction_rows(raw_transactions(spark, root))


def fact_transactions(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The transactions fact as a lazy DataFrame (not stored)."""
    return fact_of(raw_transactions(spark, root), as_of)


def build_transactions(
    spark: SparkSession,
    root: str,
    out_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    loaded_at: dt.datetime | None = None,
    enforce: bool = True,
) -> DataFrame:
    """Whole transaction job: the fact and the dead letters from one parse, in one run.

    With ``enforce``, a broken error rule fails the job before the fact is published.

    The parsed distinct rows are checkpointed so both outputs read one parse.
    """
    parsed = cut_lineage(parsed_rows(raw_transactions(spark, root).distinct()))
    stamp = F.lit(loaded_at) if loaded_at else F.current_timestamp()
    dlq = dead_letters(parsed, "transaction_data").select(*DEAD_LETTER_COLUMNS)
    publish(dlq.withColumn("_detected_at", stamp).withColumn("_as_of", F.lit(as_of)), f"{out_dir}/transaction_dead_letters")
    fact = transactions_fact(staged_from_parsed(parsed), as_of)
    if enforce:
        raise_on_errors(quality_report({"fct_transactions": fact}, transaction_rules()))
    publish(fact.withColumn("_loaded_at", stamp).withColumn("_as_of", F.lit(as_of)), f"{out_dir}/fct_transactions")
    return fact


def fct_transactions(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Whole transaction job; returns the stored fact."""
    base = out_dir or new_run_dir(spark, "fct_transactions")
    build_transactions(spark, root, base, as_of)
    return read_published(spark, f"{base}/fct_transactions").select(*FACT_COLUMNS)


def transaction_dead_letters(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Dead-letter table of transactions with missing or malformed JSON; published once its error types are checked."""
    table = f"{out_dir or new_run_dir(spark, 'transaction_dead_letters')}/transaction_dead_letters"
    version = stage(dead_letter_rows(raw_transactions(spark, root)).withColumn("_detected_at", F.current_timestamp()), table)
    known_types = Rule("transaction_dead_letters", "error_type", ACCEPTED_VALUES, values=DEAD_LETTER_TYPES)
    raise_on_errors(quality_report({"transaction_dead_letters": spark.read.parquet(version)}, [known_types]))
    release(spark, version)
    return read_published(spark, table).select(*DEAD_LETTER_COLUMNS)


def dead_letter_scan(spark: SparkSession, root: str) -> DataFrame:
    """Reads back the stored dead-letter table in full."""
    base = new_run_dir(spark, "dead_letter_scan")
    transaction_dead_letters(spark, root, out_dir=base)
    return read_published(spark, f"{base}/transaction_dead_letters").select(*DEAD_LETTER_COLUMNS)


def dead_letter_report_from(stored: DataFrame) -> DataFrame:
    """Dead-lettered transactions of the stored table, newest detection first."""
    return stored.orderBy(F.col("_detected_at").desc()).select(
        "transaction_id", "merchant_name", "error_type", "error_message"
    )


def dead_letter_report(spark: SparkSession, root: str) -> DataFrame:
    """Dead-lettered transactions, newest detection first."""
    base = new_run_dir(spark, "dead_letter_report")
    transaction_dead_letters(spark, root, out_dir=base)
    return dead_letter_report_from(read_published(spark, f"{base}/transaction_dead_letters"))


def merchant_certification_summary_from(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy("merchant_name", "merchant_category")
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("transaction_amount").alias("total_revenue"),
            F.avg("transaction_amount").alias("avg_transaction_amount"),
            F.max("is_halal_certified").alias("is_halal_certified"),
            F.max("certificate_id").alias("certificate_id"),
            F.max("certificate_expiry_date").alias("certificate_expiry_date"),
            F.max("is_certificate_valid").alias("is_certificate_valid"),
        )
        .orderBy(F.col("total_revenue").desc())
    )


def merchant_certification_summary(spark: SparkSession, root: str) -> DataFrame:
    return merchant_certification_summary_from(fact_transactions(spark, root))


def payment_method_certification_from(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy("payment_method", "is_halal_certified")
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("transaction_amount").alias("total_amount"),
            F.avg("transaction_amount").alias("avg_amount"),
        )
        .orderBy(F.col("total_amount").desc())
    )


def payment_method_certification(spark: SparkSession, root: str) -> DataFrame:
    return payment_method_certification_from(fact_transactions(spark, root))


def certificate_expiry_monitor_from(fact: DataFrame) -> DataFrame:
    keys = [
        "merchant_id", "merchant_name", "merchant_category", "certificate_id",
        "certificate_expiry_date", "is_certificate_valid", "days_until_certificate_expiry",
    ]
    return (
        fact.filter(F.col("is_halal_certified"))
        .groupBy(*keys)
        .agg(F.count("*").alias("recent_transactions"), F.sum("transaction_amount").alias("recent_revenue"))
        .orderBy(F.col("days_until_certificate_expiry").asc_nulls_last())
    )


def certificate_expiry_monitor(spark: SparkSession, root: str) -> DataFrame:
    return certificate_expiry_monitor_from(fact_transactions(spark, root))


def hourly_transaction_patterns_from(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy("transaction_hour", "merchant_category")
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("transaction_amount").alias("total_amount"),
            F.avg("transaction_amount").alias("avg_amount"),
        )
        .orderBy("transaction_hour", "merchant_category")
    )


def hourly_transaction_patterns(spark: SparkSession, root: str) -> DataFrame:
    return hourly_transaction_patterns_from(fact_transactions(spark, root))


def certification_totals(spark: SparkSession, root: str) -> DataFrame:
    return fact_transactions(spark, root).groupBy("is_halal_certified").agg(
        F.count("*").alias("transaction_count"), F.sum("transaction_amount").alias("total_amount")
    )


def merchant_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return (
        fact_transactions(spark, root)
        .filter(F.col("transaction_date_key").isNotNull() & F.col("merchant_id").isNotNull())
        .groupBy("merchant_id", "transaction_date_key", "currency_code")
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("transaction_amount").alias("revenue"),
            F.count_if(F.col("is_halal_certified")).alias("certified_count"),
        )
    )


def certificates_expiring_soon(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, horizon_days: int = 90) -> DataFrame:
    fact = fact_transactions(spark, root, as_of)
    days = F.col("days_until_certificate_expiry")
    merchants = F.array_sort(F.collect_set("merchant_id"))
    return (
        fact.filter((days >= 0) & (days <= horizon_days))
        .groupBy("certificate_id", "certificate_expiry_date")
        .agg(
            F.first(days).alias("days_until_certificate_expiry"),
            F.when(F.size(merchants) > 0, F.array_join(merchants, ",")).alias("merchant_ids"),
            F.count("*").alias("transaction_count"),
            F.sum("transaction_amount").alias("revenue"),
        )
    )


def currency_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of transactions and revenue per staged currency code."""
    by_code = fact_transactions(spark, root).groupBy("currency_code").agg(
        F.count("*").alias("transaction_count"), F.sum("transaction_amount").alias("revenue")
    )
    total = F.sum("transaction_count").over(Window.partitionBy())
    return by_code.select(
        "currency_code",
        "transaction_count",
        "revenue",
        (F.col("transaction_count") / total).cast("double").alias("share"),
        F.coalesce(F.col("currency_code").isin(*ACCEPTED_CURRENCIES), F.lit(False)).alias("accepted"),
    )


def expired_certificate_transactions(spark: SparkSession, root: str) -> DataFrame:
    fact = fact_transactions(spark, root)
    past = days_between(F.col("transaction_date_key"), F.col("certificate_expiry_date"))
    return fact.filter(
        F.col("is_halal_certified")
        & F.col("certificate_expiry_date").isNotNull()
        & F.col("transaction_date_key").isNotNull()
        & (F.col("transaction_date_key") > F.col("certificate_expiry_date"))
    ).select(
        "transaction_id", "merchant_id", "certificate_id", "certificate_expiry_date",
        "transaction_date_key", past.alias("days_past_expiry"), "transaction_amount",
    )


def late_transactions(spark: SparkSession, root: str, threshold_seconds: int = 3600) -> DataFrame:
    """Per merchant: transactions ingested more than ``threshold_seconds`` after the event."""
    fact = fact_transactions(spark, root)
    event_utc = F.convert_timezone(F.lit(LOCAL_ZONE), F.lit("UTC"), F.col("transaction_timestamp"))
    lag = whole_units_between(event_utc, F.col("created_at"), 1_000_000)
    return fact.withColumn("_lag", lag).groupBy("merchant_id").agg(
        F.count_if(F.col("_lag") > threshold_seconds).alias("late_count"),
        F.count("_lag").alias("total_count"),
        F.max("_lag").cast("bigint").alias("max_lag_seconds"),
    )


def merchant_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Merchants spelled more than one way; the most frequent normalised spelling wins."""
    staged = stage_transactions(spark, root).filter(F.col("is_valid_json") & F.col("merchant_id").isNotNull())
    names = staged.select(
        "merchant_id",
        F.explode(F.array("merchant_name_resolved", "merchant_name")).alias("name"),
    ).filter(F.col("name").isNotNull())
    spelled = names.groupBy("merchant_id", "name").agg(F.count("*").alias("n"))
    spelled = spelled.withColumn("norm", F.lower(strip_ws(nfkc(F.col("name")))))
    by_norm = spelled.groupBy("merchant_id", "norm").agg(F.sum("n").alias("n"))
    canonical = by_norm.groupBy("merchant_id").agg(
        F.count("*").alias("normalized_count"),
        F.min_by(F.col("norm"), F.struct((-F.col("n")).alias("neg"), F.col("norm"))).alias("canonical_name"),
    )
    variants = spelled.groupBy("merchant_id").agg(F.count("*").alias("variant_count"))
    return variants.filter(F.col("variant_count") > 1).join(canonical, "merchant_id").select(
        "merchant_id", "variant_count", "normalized_count", "canonical_name"
    )


def json_key_registry(spark: SparkSession, root: str) -> DataFrame:
    """Which object-key paths occur in valid documents, and which whitelisted ones are missing."""
    parsed = parsed_rows(raw_transactions(spark, root).distinct()).filter(F.col("is_valid_json"))
    return key_registry(parsed, WHITELISTED_PATHS)


def renamed_key_proposals(spark: SparkSession, root: str) -> DataFrame:
    """Unknown JSON keys whose values show that they are renamed whitelisted ones."""
    parsed = parsed_rows(raw_transactions(spark, root).distinct()).filter(F.col("is_valid_json"))
    return propose_renames(parsed, WHITELISTED_PATHS)


def recovered_merchant_ids(fact: DataFrame) -> DataFrame:
    """Merchants of the fact rows without a merchant id, found by the names that known merchants use."""
    named = fact.withColumn("spelling", spelling_key(F.col("merchant_name"))).filter(strip_ws(F.col("merchant_name")) != "")
    known = named.filter(F.col("merchant_id").isNotNull()).select("spelling", "merchant_id").distinct()
    known = known.groupBy("spelling").agg(F.count("*").alias("found"), F.min("merchant_id").alias("only_id"))
    # Stored first, so that Spark can split a name that many rows carry.
    lost = named.filter(F.col("merchant_id").isNull()).join(cut_lineage(known), "spelling", "left")
    return lost.select(
        "transaction_id", "merchant_name", F.coalesce("found", F.lit(0)).cast("bigint").alias("candidate_count"),
        F.when(F.col("found") == 1, F.col("only_id")).alias("recovered_merchant_id"), "transaction_amount",
    )


def recover_merchant_ids(spark: SparkSession, root: str) -> DataFrame:
    """The merchant of every transaction that names one without its id."""
    return recovered_merchant_ids(cut_lineage(fact_transactions(spark, root)))


def json_alias_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Merchant id from the canonical path, else from a renamed key."""
    parsed = parsed_rows(raw_transactions(spark, root)).filter(F.col("is_valid_json"))
    doc = F.col("_doc")
    canonical = json_text(doc, "$.merchant.id")
    aliases = [json_text(doc, p) for p in MERCHANT_ID_ALIASES]
    source = F.when(canonical.isNotNull(), F.lit("canonical"))
    for a in aliases:
        source = source.when(a.isNotNull(), F.lit("alias"))
    return parsed.select(
        "transaction_id",
        F.coalesce(canonical, *aliases).alias("merchant_id"),
        source.alias("id_source"),
    )


def json_decimal_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Transaction amounts as exact decimal(18,4)."""
    parsed = parsed_rows(raw_transactions(spark, root)).filter(F.col("is_valid_json"))
    return parsed.select(
        "transaction_id",
        json_exact_decimal(F.col("_doc"), "$.transaction.amount.value", 18, 4).alias("amount_decimal"),
    )


def reconcile_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Input transactions equal facts plus dead letters, with no orphans either way."""
    raw = raw_transactions(spark, root)
    distinct_raw = raw.distinct()
    parsed = parsed_rows(distinct_raw)
    fact = transactions_fact(staged_from_parsed(parsed))
    dlq = dead_letters(parsed, "transaction_data")
    accounted = fact.select("transaction_id").unionByName(dlq.select("transaction_id"))
    unaccounted = distinct_raw.join(accounted.distinct(), "transaction_id", "left_anti")
    not_in_input = fact.join(distinct_raw.select("transaction_id").distinct(), "transaction_id", "left_anti")
    duplicates = distinct_raw.groupBy("transaction_id").count().filter(F.col("count") > 1)
    values = {
        "distinct_input_rows": distinct_raw.agg(F.count("*").alias("v")),
        "fact_rows": fact.agg(F.count("*").alias("v")),
        "dead_letter_rows": dlq.agg(F.count("*").alias("v")),
        "unaccounted": unaccounted.agg(F.count("*").alias("v")),
        "fact_not_in_input": not_in_input.agg(F.count("*").alias("v")),
        "duplicate_transaction_ids": duplicates.agg(F.count("*").alias("v")),
    }
    balance = F.col("fact_rows") + F.col("dead_letter_rows") == F.col("distinct_input_rows")
    rules = {
        "distinct_input_rows": balance,
        "fact_rows": balance,
        "dead_letter_rows": balance,
        "unaccounted": F.col("unaccounted") == 0,
        "fact_not_in_input": F.col("fact_not_in_input") == 0,
    }
    return checks_table(values, rules)


__all__ = ["DEAD_LETTER_TYPES", "TRANSACTION_FIELDS"]
