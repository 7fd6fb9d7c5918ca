"""Headered CSV feeds: quotes escaped by doubling, NULL as an empty unquoted field."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_text_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read headered CSV with every column as text.

    Fields may span lines (JSON with line breaks); a doubled quote is a literal quote; an
    empty unquoted field is NULL and a quoted empty field is the empty string.
    """
    return (
        spark.read.schema(text_schema(columns))
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_text_csv(df: DataFrame, path: str) -> None:
    """Write headered CSV that ``read_text_csv`` reads back to the same values."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("nullValue", None)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
