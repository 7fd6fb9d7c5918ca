"""Merchants: the stored merchant dimension, revenue after refunds, certificate renewals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.functions.calendar import days_between
from feedforge.functions.casts import DECIMAL_TEXT
from feedforge.functions.json import json_exact_decimal
from feedforge.functions.text import strip_ws
from feedforge.operators.quality import require_unique_not_null
from feedforge.operators.semistructured import flatten
from feedforge.plans import transactions
from feedforge.session import cut_lineage, new_run_dir
from feedforge.sources.feeds import read_feed
from feedforge.sources.store import publish, read_published

MONEY = "decimal(38,4)"


def merchant_dimension(fact: DataFrame, as_of: dt.date = transactions.DEFAULT_AS_OF) -> DataFrame:
    """One row per merchant id with its freshest name, category and certificate.

    Transactions are first combined per certificate, which also finds each certificate's latest
    expiry, then per merchant; both steps pre-aggregate before their shuffle.
    """
    order = F.struct("transaction_timestamp", "transaction_id")

    def freshest(column: str) -> Column:
        return F.max(F.when(F.col(column).isNotNull(), F.struct(order.alias("at"), F.col(column).alias("value"))))

    per_certificate = fact.filter(F.col("merchant_id").isNotNull()).groupBy("merchant_id", "certificate_id").agg(
        freshest("merchant_name").alias("name"),
        freshest("merchant_category").alias("category"),
        F.max(order).alias("at"),
        F.max("certificate_expiry_date").alias("expiry"),
        F.min("transaction_timestamp").alias("first"),
        F.max("transaction_timestamp").alias("last"),
        F.count("*").alias("n"),
    )
    certificate = F.when(F.col("certificate_id").isNotNull(), F.struct("at", "certificate_id", "expiry"))
    per_merchant = per_certificate.groupBy("merchant_id").agg(
        F.max("name").alias("name"),
        F.max("category").alias("category"),
        F.max(certificate).alias("certificate"),
        F.min("first").alias("first_transaction_at"),
        F.max("last").alias("last_transaction_at"),
        F.sum("n").alias("transaction_count"),
    )
    return per_merchant.select(
        "merchant_id",
        F.col("name.value").alias("merchant_name"),
        F.col("category.value").alias("merchant_category"),
        F.col("certificate.certificate_id").alias("certificate_id"),
        F.col("certificate.expiry").alias("certificate_expiry_date"),
        (F.col("certificate.expiry") >= F.lit(as_of)).alias("is_certificate_valid"),
        "first_transaction_at",
        "last_transaction_at",
        "transaction_count",
    )


def dim_merchants(
    spark: SparkSession, root: str, as_of: dt.date = transactions.DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Whole merchant job: the transaction feed to the stored merchant dimension."""
    table = f"{out_dir or new_run_dir(spark, 'dim_merchants')}/dim_merchants"
    dim = cut_lineage(merchant_dimension(transactions.fact_transactions(spark, root, as_of), as_of))
    require_unique_not_null(dim, "merchant_id", "dim_merchants")
    publish(dim.withColumn("_loaded_at", F.current_timestamp()).withColumn("_as_of", F.lit(as_of)), table)
    return read_published(spark, table).select(*dim.columns)


def transaction_money(raw: DataFrame) -> DataFrame:
    """Valid transactions with merchant, currency and the exact decimal amount; copies dropped."""
    parsed = transactions.parsed_rows(raw).withColumn(
        "amount", json_exact_decimal(F.col("_doc"), "$.transaction.amount.value", 18, 4)
    )
    columns = ["transaction_id", "merchant_id", "currency_code", "amount"]
    staged = flatten(parsed, [f for f in transactions.TRANSACTION_FIELDS if f.name in columns])
    return staged.dropDuplicates(["transaction_id"]).filter("is_valid_json").select(*columns)


def refund_amount(text: Column) -> Column:
    """Exact amount of a refund's text, rounded half up to four places; NULL for any other text."""
    trimmed = strip_ws(text)
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast(MONEY))


def refund_outcomes(refunds: DataFrame, money: DataFrame) -> DataFrame:
    """Distinct refunds with their exact amount and the reasons for which they count nowhere."""
    known = money.select(F.col("transaction_id").alias("_known"))
    valued = refunds.distinct().withColumn("refund_amount", refund_amount(F.col("amount")))
    reasons = F.array(
        F.when(F.col("refund_amount").isNull(), F.lit("amount")), F.when(F.col("_known").isNull(), F.lit("transaction_id"))
    )
    joined = valued.join(known, F.col("transaction_id") == F.col("_known"), "left")
    return joined.withColumn("reject_reasons", F.array_compact(reasons)).drop("_known")


def net_revenue(money: DataFrame, counted: DataFrame) -> DataFrame:
    """Revenue per merchant and currency less the ``counted`` refunds of its transactions.

    Refunds are summed per transaction before the join, so each transaction counts once.
    """
    per_transaction = counted.groupBy(F.col("transaction_id").alias("_refunded")).agg(
        F.count("*").alias("refunds"), F.sum("refund_amount").cast(MONEY).alias("refunded")
    )

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast(MONEY)

    return (
        money.join(per_transaction, F.col("transaction_id") == F.col("_refunded"), "left")
        .groupBy("merchant_id", "currency_code")
        .agg(
            total("amount").alias("gross_revenue"),
            F.coalesce(F.sum("refunds"), F.lit(0)).cast("bigint").alias("refund_count"),
            total("refunded").alias("refunded_amount"),
        )
        .withColumn("net_revenue", (F.col("gross_revenue") - F.col("refunded_amount")).cast(MONEY))
    )


def merchant_net_revenue(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Revenue after refunds and reversals; refunds that count nowhere go to a quarantine table."""
    table = f"{out_dir or new_run_dir(spark, 'merchant_net_revenue')}/refund_rejects"
    money = cut_lineage(transaction_money(transactions.raw_transactions(spark, root)))
    outcomes = cut_lineage(refund_outcomes(read_feed(spark, root, "refund_feed"), money))
    counts = F.size("reject_reasons") == 0
    publish(outcomes.filter(~counts).drop("refund_amount"), table)
    return net_revenue(money, outcomes.filter(counts))


def renewal_gaps(fact: DataFrame) -> DataFrame:
    """Days from each certificate's expiry to the first sight of the merchant's next certificate."""
    used = fact.filter(
        F.col("is_halal_certified")
        & F.col("merchant_id").isNotNull()
        & F.col("certificate_id").isNotNull()
        & F.col("transaction_date_key").isNotNull()
    )
    certificates = used.groupBy("merchant_id", "certificate_id").agg(
        F.min("transaction_date_key").alias("first_seen"), F.max("certificate_expiry_date").alias("certificate_expiry_date")
    )
    # One row per certificate: a merchant's window holds its certificates, not its transactions.
    in_order = Window.partitionBy("merchant_id").orderBy("first_seen", "certificate_id")
    following = certificates.select(
        "merchant_id",
        "certificate_id",
        "certificate_expiry_date",
        F.lead("certificate_id").over(in_order).alias("next_certificate_id"),
        F.lead("first_seen").over(in_order).alias("next_first_seen"),
    )
    gap = days_between(F.col("next_first_seen"), F.col("certificate_expiry_date"))
    return following.filter(F.col("next_certificate_id").isNotNull()).withColumn("gap_days", gap)


def certificate_renewal_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Renewal gaps over the current and the archived transactions."""
    raw = transactions.raw_transactions(spark, root).unionByName(read_feed(spark, root, "txn_archive"))
    return renewal_gaps(transactions.fact_of(raw))
