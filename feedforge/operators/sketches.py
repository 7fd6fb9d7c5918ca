"""Approximate aggregates that stay cheap at scale, with stated error bounds."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge._shipping import ship_by_value

ship_by_value(__name__)


def distinct_estimate(df: DataFrame, keys: list[str], col: str, bits: int = 14) -> DataFrame:
    """(keys..., rows, estimate) with the number of distinct non-NULL ``col`` from a theta sketch.

    A sketch holds 2**``bits`` hashes: up to about half as many distinct values are counted
    exactly, more with a relative error near 1 / sqrt(2**``bits``). NULL keys form groups.
    """
    counted = df.groupBy(*keys).agg(F.count("*").alias("rows"), F.theta_sketch_agg(col, bits).alias("_sketch"))
    estimate = F.coalesce(F.theta_sketch_estimate("_sketch"), F.lit(0)).cast("double")
    return counted.select(*keys, "rows", estimate.alias("estimate"))


def group_quantiles(df: DataFrame, key: str, col: str, qs: list[float], accuracy: int = 10_000) -> DataFrame:
    """(key, n, q...) with Greenwald-Khanna quantiles; rank error at most n / accuracy.

    The summaries merge map-side, so a hot group costs no more than any other.
    """
    pct = F.percentile_approx(col, qs, accuracy)
    return df.filter(F.col(col).isNotNull()).groupBy(key).agg(
        F.count("*").alias("n"), pct.alias("_q")
    ).select(key, "n", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(qs))])


def _misra_gries(column: str, k: int):
    def summarise(batches):
        counts = pd.Series(dtype="int64")
        for pdf in batches:
            batch = pdf[column].dropna().value_counts()
            counts = counts.add(batch, fill_value=0).astype("int64")
            if len(counts) > k:
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        yield pd.DataFrame({"value": counts.index.astype(str), "lower_count": counts.values.astype("int64")})

    return summarise


def heavy_hitters(df: DataFrame, column: str, k: int = 2000) -> DataFrame:
    """(value, lower_count): Misra-Gries summaries per partition, merged by a sum.

    Each partition keeps at most ``k`` counters, so memory is bounded whatever the
    skew. The merged count of a value is at most its true count and falls short by at
    most N / (k + 1) over N input rows (Agarwal et al., "Mergeable Summaries", 2012), so
    every value holding more than that share is present.
    """
    summaries = df.select(F.col(column).cast("string").alias(column)).mapInPandas(
        _misra_gries(column, k), "value string, lower_count long"
    )
    return summaries.groupBy("value").agg(F.sum("lower_count").alias("lower_count"))


def median_col(c: str) -> Column:
    """Exact median (mean of the two middle values for an even count)."""
    return F.median(c)
