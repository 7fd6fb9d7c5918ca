"""Column profiles of raw tables: counts, exact distinct values and the shapes of texts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.functions.casts import DATE_TEXT
from feedforge.functions.text import strip_ws

INTEGER_TEXT = r"^-?[0-9]+\z"
NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column.

    Rows are first combined per distinct value, so a value that fills a third of a table is counted
    before the shuffle and its shape is looked at once.
    """
    counted = []
    for name, df in tables.items():
        table = F.lit(name).alias("table_name")
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns])
        cells = df.select(F.explode(pairs).alias("c")).groupBy("c.column_name", "c.value").agg(F.count("*").alias("n"))
        # A row without weight for each column keeps the columns of an empty table.
        names = F.explode(F.array(*[F.lit(c) for c in df.columns]))
        seeds = df.sparkSession.range(1).select(
            table, names.alias("column_name"), F.lit(None).cast("string").alias("value"), F.lit(0).cast("bigint").alias("n")
        )
        counted += [cells.select(table, "column_name", "value", "n"), seeds]
    value, n = F.col("value"), F.col("n")
    trimmed = strip_ws(value)

    def rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, n).otherwise(0))

    return reduce(DataFrame.unionByName, counted).groupBy("table_name", "column_name").agg(
        F.sum(n).alias("row_count"),
        rows_where(value.isNull()).alias("null_count"),
        rows_where(trimmed == "").alias("blank_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).cast("bigint").alias("max_length"),
        rows_where(trimmed.rlike(INTEGER_TEXT)).alias("integer_count"),
        rows_where(trimmed.rlike(NUMBER_TEXT)).alias("number_count"),
        rows_where(trimmed.rlike(DATE_TEXT) & trimmed.try_cast("date").isNotNull()).alias("date_count"),
    )
