"""Sales reports over the transactions fact: the dashboard cube and revenue under a certificate."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.plans import transactions
from feedforge.session import cut_lineage, new_run_dir
from feedforge.sources.feeds import read_feed
from feedforge.sources.store import publish, read_published

CUBE_DIMENSIONS = ["sales_month", "merchant_category", "payment_method", "is_halal_certified"]


def sales_cube(fact: DataFrame) -> DataFrame:
    """Transactions, revenue and distinct merchants for every subset of the dimensions, per currency.

    ``level`` names the dimensions that a row is grouped by; the others are NULL in it. The fact is summed
    per merchant first, so that the 16 levels multiply those sums and not the transactions.
    """
    month = F.trunc("transaction_date_key", "month")
    per_merchant = (
        fact.withColumn("sales_month", month)
        .groupBy("currency_code", *CUBE_DIMENSIONS, "merchant_id")
        .agg(F.count("*").alias("n"), F.sum("transaction_amount").alias("amount"))
    )
    subsets = [s for size in range(len(CUBE_DIMENSIONS) + 1) for s in combinations(CUBE_DIMENSIONS, size)]
    levels = per_merchant.groupingSets([["currency_code", *s] for s in subsets], "currency_code", *CUBE_DIMENSIONS)
    level = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in CUBE_DIMENSIONS])
    cube = levels.agg(
        level.alias("level"),
        F.sum("n").alias("transaction_count"),
        F.sum("amount").alias("revenue"),
        F.count_distinct("merchant_id").alias("merchant_count"),
    )
    return cube.select("level", "currency_code", *CUBE_DIMENSIONS, "transaction_count", "revenue", "merchant_count")


def transaction_cube(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the cube that dashboards read; returns the stored cube."""
    table = f"{out_dir or new_run_dir(spark, 'transaction_cube')}/transaction_cube"
    cube = sales_cube(transactions.fact_transactions(spark, root))
    publish(cube.withColumn("_loaded_at", F.current_timestamp()), table)
    return read_published(spark, table).select(*cube.columns)


def revenue_under_certificate(fact: DataFrame) -> DataFrame:
    """Monthly revenue per merchant and currency, and how much of it fell on days with a certificate in force.

    A certificate is in force from the first day on which a certified transaction carries it to its latest
    expiry. A day is covered if any certificate that began by then has not expired, so a running maximum of
    the expiries over a merchant's days answers it without comparing transactions with certificates.
    """
    certificate = F.when(F.col("is_halal_certified"), F.col("certificate_id"))
    daily = cut_lineage(
        fact.filter(F.col("merchant_id").isNotNull() & F.col("transaction_date_key").isNotNull())
        .groupBy("merchant_id", F.col("transaction_date_key").alias("day"), "currency_code", certificate.alias("certificate_id"))
        .agg(
            F.count("*").alias("n"),
            F.sum("transaction_amount").alias("amount"),
            F.max(F.when(F.col("is_halal_certified"), F.col("certificate_expiry_date"))).alias("expiry"),
        )
    )
    certificates = daily.filter("certificate_id is not null").groupBy("merchant_id", "certificate_id")
    starts = certificates.agg(F.min("day").alias("day"), F.max("expiry").alias("expiry"))
    sales = daily.groupBy("merchant_id", "day", "currency_code").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    # At most one row per day and currency and one per starting day: a window holds a calendar, not sales.
    begun = starts.groupBy("merchant_id", "day").agg(F.max("expiry").alias("expiry"))
    so_far = Window.partitionBy("merchant_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    days = sales.unionByName(begun, allowMissingColumns=True)
    covered = F.coalesce(F.max("expiry").over(so_far) >= F.col("day"), F.lit(False))
    marked = days.withColumn("covered", covered).filter("n is not null")
    return marked.groupBy("merchant_id", F.trunc("day", "month").alias("sales_month"), "currency_code").agg(
        F.sum("n").alias("transaction_count"),
        F.coalesce(F.sum(F.when(F.col("covered"), F.col("n"))), F.lit(0)).cast("bigint").alias("covered_count"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("covered"), F.col("amount"))), F.lit(0.0)).alias("covered_revenue"),
    )


def certified_revenue_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Revenue under a certificate over the current and the archived transactions."""
    raw = transactions.raw_transactions(spark, root).unionByName(read_feed(spark, root, "txn_archive"))
    return revenue_under_certificate(transactions.fact_of(raw))


# Expected results in SQL (DuckDB, the transactions fact registered as ``fct_transactions``).
SALES_CUBE_SQL = """
SELECT concat_ws(',', CASE WHEN grouping(sales_month) = 0 THEN 'sales_month' END,
                      CASE WHEN grouping(merchant_category) = 0 THEN 'merchant_category' END,
                      CASE WHEN grouping(payment_method) = 0 THEN 'payment_method' END,
                      CASE WHEN grouping(is_halal_certified) = 0 THEN 'is_halal_certified' END) AS level,
       currency_code, sales_month, merchant_category, payment_method, is_halal_certified,
       count(*) AS transaction_count, sum(transaction_amount) AS revenue, count(DISTINCT merchant_id) AS merchant_count
FROM (SELECT *, CAST(date_trunc('month', transaction_date_key) AS DATE) AS sales_month FROM fct_transactions)
GROUP BY currency_code, CUBE (sales_month, merchant_category, payment_method, is_halal_certified)
"""

REVENUE_UNDER_CERTIFICATE_SQL = """
WITH sales AS (SELECT * FROM fct_transactions WHERE merchant_id IS NOT NULL AND transaction_date_key IS NOT NULL),
certificates AS (
    SELECT merchant_id, certificate_id, min(transaction_date_key) AS first_day, max(certificate_expiry_date) AS last_day
    FROM sales WHERE is_halal_certified AND certificate_id IS NOT NULL GROUP BY merchant_id, certificate_id),
marked AS (
    SELECT *, EXISTS (SELECT 1 FROM certificates c WHERE c.merchant_id = s.merchant_id
                      AND s.transaction_date_key BETWEEN c.first_day AND c.last_day) AS covered
    FROM sales s)
SELECT merchant_id, CAST(date_trunc('month', transaction_date_key) AS DATE) AS sales_month, currency_code,
       count(*) AS transaction_count, count(*) FILTER (covered) AS covered_count,
       coalesce(sum(transaction_amount), 0.0) AS revenue,
       coalesce(sum(transaction_amount) FILTER (covered), 0.0) AS covered_revenue
FROM marked GROUP BY ALL
"""
