"""Exact ranks, running sums and running maxima within groups, without gathering a hot group in one task.

A plain ``Window.partitionBy(keys)`` sends every row of a key to one task; a key holding a
third of the table then runs in a single task. Here the rows are range-partitioned on the
group keys *and* the order, so a hot group spans many partitions; each partition numbers
its slice locally, and the slices' counts are turned into per-slice offsets by a window
over one row per (slice, group). The slice assignment is checkpointed once, so both uses
read the same one. The result equals the plain window whenever ``order`` breaks ties.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedforge.session import cut_lineage


def running_rank(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    rank_col: str = "rank",
    prior_sums: dict[str, str] | None = None,
    prior_max: dict[str, str] | None = None,
    num_slices: int | None = None,
) -> DataFrame:
    """Adds ``rank_col`` (1-based row number within ``keys`` by ``order``) and, for each
    ``out: col`` in ``prior_sums``, the sum of ``col`` over the group's earlier rows (0 for the first);
    for each in ``prior_max``, their greatest ``col`` (NULL for the first).
    """
    prior_sums, prior_max = prior_sums or {}, prior_max or {}
    spark = df.sparkSession
    n = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_cols = [F.col(k) for k in keys]
    # The slice of each row is sampled once and stored, so the local numbering and the
    # per-slice counts below read the same assignment (two range exchanges would sample
    # two different sets of bounds).
    sliced = cut_lineage(df.repartitionByRange(n, *key_cols, *order).withColumn("_slice", F.spark_partition_id()))
    local = Window.partitionBy("_slice", *keys).orderBy(*order)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    numbered = sliced.withColumn("_local_rank", F.row_number().over(local))
    for out, c in prior_sums.items():
        numbered = numbered.withColumn(f"_local_{out}", F.coalesce(F.sum(c).over(before), F.lit(0)))
    for out, c in prior_max.items():
        numbered = numbered.withColumn(f"_local_{out}", F.max(c).over(before))
    pieces = sliced.groupBy("_slice", *keys).agg(
        F.count("*").alias("_n"),
        *[F.sum(c).alias(f"_s_{out}") for out, c in prior_sums.items()],
        *[F.max(c).alias(f"_m_{out}") for out, c in prior_max.items()],
    )
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        F.col("_slice").alias("_o_slice"),
        *[F.col(k).alias(f"_o_{k}") for k in keys],
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_s_{out}").over(earlier), F.lit(0)).alias(f"_off_{out}") for out in prior_sums],
        *[F.max(f"_m_{out}").over(earlier).alias(f"_off_{out}") for out in prior_max],
    )
    on = [F.col("_slice") == F.col("_o_slice")] + [F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in keys]
    joined = numbered.join(offsets, on)
    result = joined.withColumn(rank_col, (F.col("_local_rank") + F.col("_off")).cast("bigint"))
    for out in prior_sums:
        result = result.withColumn(out, F.col(f"_local_{out}") + F.col(f"_off_{out}"))
    for out in prior_max:
        result = result.withColumn(out, F.greatest(f"_local_{out}", f"_off_{out}"))
    return result.select(*df.columns, rank_col, *prior_sums, *prior_max)


def with_middle(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Adds ``is_middle``, true on the one or two middle rows of each group by ``order``.

    The mean of their values is the group's exact median, found without a task that holds the group.
    """
    ranked = cut_lineage(running_rank(df, keys, order, rank_col="_rank"))
    # Stored first, so that Spark can split a hot group in the join.
    sizes = cut_lineage(ranked.groupBy(*keys).agg(F.count("*").alias("_size")).withColumnsRenamed({k: f"_{k}" for k in keys}))
    joined = ranked.join(sizes, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    twice = F.col("_rank") * 2
    return joined.select(*df.columns, twice.between(F.col("_size"), F.col("_size") + 2).alias("is_middle"))
