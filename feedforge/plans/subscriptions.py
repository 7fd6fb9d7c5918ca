"""Subscriptions over time: services held twice at once, and monthly movement per category."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.operators.windows import running_rank
from feedforge.plans import services
from feedforge.session import cut_lineage

# Stands for the end of a service without an end date; later than any stored time.
_OPEN = dt.datetime(9999, 12, 31, 23, 59, 59)


def overlaps(fact: DataFrame) -> DataFrame:
    """Services that start while an earlier one of the same person and name still runs.

    ``covered_until`` is the latest end among the earlier ones, NULL when one of them is open.
    """
    keys = ["unified_user_id", "service_name_canonical"]
    open_end = F.lit(_OPEN).cast("timestamp_ntz")
    running = (
        fact.filter(F.col("unified_user_id").isNotNull() & F.col("service_name_canonical").isNotNull())
        .filter(F.col("end_date").isNull() | (F.col("end_date") > F.col("start_date")))
        .filter(F.col("start_date").isNotNull())
        .select("service_key", *keys, "source_system", "start_date", "end_date")
        .withColumn("_until", F.coalesce("end_date", open_end))
    )
    # Ranked by many tasks: a shared contact can give one person very many services.
    ranked = running_rank(running, keys, [F.col("start_date"), F.col("service_key")], prior_max={"_covered": "_until"})
    return ranked.filter(F.col("_covered") > F.col("start_date")).select(
        "service_key", *keys, "source_system", "start_date", "end_date",
        F.when(F.col("_covered") < open_end, F.col("_covered")).alias("covered_until"),
    )


def overlapping_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """People who hold the same service twice at a time, to stop double charging."""
    return overlaps(services.user_service_facts(spark, root))


def monthly_movement(fact: DataFrame, as_of: dt.date = services.DEFAULT_AS_OF) -> DataFrame:
    """Services started, ended and running at month end, per category and month up to ``as_of``.

    Months without movement are included, from the first start among all services.
    """
    kept = fact.filter(
        F.col("start_date").isNotNull() & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
    )
    moves = F.array(
        F.struct(F.col("start_date").alias("at"), F.lit(1).alias("started"), F.lit(0).alias("ended")),
        F.struct(F.col("end_date").alias("at"), F.lit(0).alias("started"), F.lit(1).alias("ended")),
    )
    monthly = cut_lineage(
        kept.select("service_category", F.explode(moves).alias("m"))
        .filter(F.col("m.at").isNotNull())
        .groupBy("service_category", F.trunc("m.at", "month").alias("month"))
        .agg(F.sum("m.started").alias("started"), F.sum("m.ended").alias("ended"))
    )
    first, last = monthly.agg(F.min("month")).first()[0], as_of.replace(day=1)
    if first is None or first > last:
        months = F.array().cast("array<date>")
    else:
        months = F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))
    quiet = monthly.select("service_category").distinct().select(
        "service_category", F.explode(months).alias("month"), F.lit(0).alias("started"), F.lit(0).alias("ended")
    )
    complete = monthly.filter(F.col("month") <= F.lit(last)).unionByName(quiet).groupBy("service_category", "month").agg(
        F.sum("started").alias("started"), F.sum("ended").alias("ended")
    )
    # One row per category and month, so a category's window is as short as its history.
    to_date = Window.partitionBy("service_category").orderBy("month")
    return complete.withColumn("running", F.sum(F.col("started") - F.col("ended")).over(to_date))


def service_monthly_movement(spark: SparkSession, root: str, as_of: dt.date = services.DEFAULT_AS_OF) -> DataFrame:
    """Monthly subscriber movement per service category, for churn reporting."""
    return monthly_movement(services.user_service_facts(spark, root, as_of), as_of)
