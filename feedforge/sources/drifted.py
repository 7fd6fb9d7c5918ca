"""Parquet exports whose files disagree on physical types.

Spark cannot read such files in one scan (``mergeSchema`` and a forced read schema
both fail when a column is text in one file and a number in another). Files are
therefore grouped by their footer schema, each group is read on its own, one contract
types every group, and the typed groups are unioned.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def schema_groups(spark: SparkSession, paths: list[str]) -> list[tuple[T.StructType, list[str]]]:
    """Paths grouped by physical schema (read from Parquet footers only)."""
    groups: dict[str, tuple[T.StructType, list[str]]] = {}
    for p in paths:
        schema = spark.read.parquet(p).schema
        key = schema.json()
        groups.setdefault(key, (schema, []))[1].append(p)
    return list(groups.values())


def is_all_text(schema: T.StructType, except_columns: tuple[str, ...] = ()) -> bool:
    return all(isinstance(f.dataType, T.StringType) for f in schema.fields if f.name not in except_columns)


def read_under_contract(
    spark: SparkSession,
    paths: list[str],
    typed: Callable[[DataFrame], DataFrame],
    origin: Callable[[T.StructType], str],
) -> DataFrame:
    """Each schema group read separately, typed by ``typed``, tagged with ``origin``, unioned."""
    out = None
    for schema, group in schema_groups(spark, paths):
        part = typed(spark.read.schema(schema).parquet(*group)).withColumn("origin", F.lit(origin(schema)))
        out = part if out is None else out.unionByName(part)
    return out
