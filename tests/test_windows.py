"""Skew-safe running ranks equal the plain window, with a hot group and NULL keys."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from feedforge.operators.windows import running_rank
from tests.bags import bag


def test_running_rank_equals_window(spark):
    rnd = random.Random(5)
    # made-up rows: one hot group holding a third of them, plus NULL group keys
    rows = [("hot", None, i, rnd.randrange(3)) for i in range(3000)]
    rows += [(rnd.choice(["a", "b", None]), rnd.choice(["x", None]), 3000 + i, rnd.randrange(3)) for i in range(6000)]
    df = spark.createDataFrame(rows, "k1 string, k2 string, t long, v long")
    order = [F.col("t").desc()]
    got = running_rank(df, ["k1", "k2"], order, prior_sums={"prior_v": "v"}, num_slices=7)
    w = Window.partitionBy("k1", "k2").orderBy(*order)
    want = df.select(
        "*",
        F.row_number().over(w).cast("bigint").alias("rank"),
        F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("prior_v"),
    )
    assert bag(got) == bag(want)


def test_combine_freshness_rank_matches_window(spark, odd):
    from feedforge.plans import users

    combined = users.combined_users(spark, odd)
    w = Window.partitionBy("email", "phone_number").orderBy(F.col("last_updated").desc_nulls_last(), F.col("user_key").desc())
    want = combined.drop("freshness_rank").withColumn("freshness_rank", F.row_number().over(w).cast("bigint"))
    assert bag(combined) == bag(want)


def test_running_rank_keeps_every_row_when_reused(spark):
    # made-up rows; the ranked frame is checkpointed and counted, which executes it more than once
    rows = [(f"g{i % 5}" if i % 3 else None, i) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, t long")
    ranked = running_rank(df, ["g"], [F.col("t")], num_slices=9)
    stored = ranked.checkpoint(eager=True)
    assert stored.count() == 5000
    assert stored.groupBy("g").agg(F.max("rank").alias("m"), F.count("*").alias("n")).filter("m != n").count() == 0
