"""Latest version per key, and applying change rows to a snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (compared left to right).

    A single ``groupBy`` with ``max_by`` over a struct, so Spark aggregates partially
    before the shuffle and a hot key never gathers its rows in one place. NULLs in an
    order field rank lowest.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(row, F.struct(*order)).alias("_latest"))
        .select(*[F.col(f"_latest.{c}").alias(c) for c in cols])
    )


def upsert_latest(
    current: DataFrame | None,
    changes: DataFrame,
    keys: list[str],
    order: list[Column],
) -> DataFrame:
    """Apply ``changes`` to the ``current`` snapshot: latest row per key over both.

    With ``current=None`` this is a full refresh from the changes alone.
    """
    combined = changes if current is None else current.unionByName(changes)
    return latest_per_key(combined, keys, order)
