"""Receivables: which bills were unpaid at each month end, as they were known at that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.functions.calendar import days_between
from feedforge.functions.times import instant_to_local
from feedforge.plans import bills
from feedforge.session import cut_lineage


def aging_by_month_end(versions: DataFrame) -> DataFrame:
    """Open bills and their amount per month end, currency and age band.

    A bill is open at a month end if its latest version extracted by then is pending. The versions are
    reduced to one per bill and month; each stays in force until the bill's next one. Bills that are alike
    are summed before their months are listed, so a long unpaid bill does not multiply the rows.
    """
    month = F.trunc(instant_to_local(F.col("extracted_at")).cast("date"), "month")
    state = F.struct("payment_status", "currency_code", "total_amount", F.col("created_at").cast("date").alias("created_on"))
    latest = F.max_by(state, F.struct(*bills.version_order())).alias("state")
    monthly = cut_lineage(versions.withColumn("month", month).filter("month is not null").groupBy("bill_id", "month").agg(latest))
    next_month = F.lead("month").over(Window.partitionBy("bill_id").orderBy("month"))
    until = F.coalesce(F.add_months(next_month, -1), monthly.agg(F.max("month")).scalar())
    alike = (
        monthly.select("month", until.alias("until"), "state.*")
        .filter(F.col("payment_status") == "pending")
        .groupBy("month", "until", "currency_code", "created_on")
        .agg(F.count("*").alias("bills"), F.sum("total_amount").alias("amount"))
    )
    months = F.explode(F.sequence("month", "until", F.expr("interval 1 month")))
    listed = alike.withColumn("open_month", months).withColumn("month_end", F.last_day("open_month"))
    age = days_between(F.col("month_end"), F.col("created_on"))
    band = F.when(age.isNull(), "unknown").when(age <= 30, "0-30").when(age <= 60, "31-60").when(age <= 90, "61-90")
    return listed.groupBy("month_end", "currency_code", band.otherwise("over 90").alias("age_band")).agg(
        F.sum("bills").alias("open_bills"), F.sum("amount").alias("open_amount")
    )


def receivables_aging(spark: SparkSession, root: str) -> DataFrame:
    """Unpaid bills at every month end by currency and age."""
    return aging_by_month_end(bills.accepted_rows(bills.raw_bills(spark, root)))


# Expected result in SQL (DuckDB, the raw tables registered as views under their names).
RECEIVABLES_AGING_SQL = (
    f"WITH versions AS (SELECT *, date_trunc('month', timezone('Asia/Riyadh', extracted_at)) AS month "
    f"FROM ({bills.STAGED_BILLS_SQL}) WHERE is_valid_record), "
    "months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS open_month FROM versions), "
    "ranked AS (SELECT last_day(open_month) AS month_end, versions.*, row_number() OVER (PARTITION BY open_month, bill_id ORDER BY "
    + ", ".join(f"{c} DESC NULLS LAST" for c in bills.VERSION_ORDER)
    + ") AS rn FROM months JOIN versions ON month <= open_month), "
    "aged AS (SELECT *, date_diff('day', CAST(created_at AS DATE), month_end) AS age FROM ranked "
    "WHERE rn = 1 AND payment_status = 'pending') "
    "SELECT month_end, currency_code, CASE WHEN age IS NULL THEN 'unknown' WHEN age <= 30 THEN '0-30' "
    "WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' ELSE 'over 90' END AS age_band, "
    "count(*) AS open_bills, sum(total_amount) AS open_amount FROM aged GROUP BY ALL"
)
