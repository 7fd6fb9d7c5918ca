"""JSON columns: validate once, flatten whitelisted paths, route bad rows, register keys."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.functions.json import DEAD_LETTER_MESSAGE, dead_letter_type, strict_parse


@dataclass(frozen=True)
class JsonField:
    """An output column extracted from the parsed document by ``extract(doc, path)``."""

    name: str
    path: str
    extract: Callable[[Column, str], Column]


def parse_column(df: DataFrame, text_col: str, doc_col: str = "_doc", valid_col: str = "is_valid_json") -> DataFrame:
    """Adds the validity flag and the parsed document (NULL when invalid), parsed once."""
    valid, doc = strict_parse(F.col(text_col))
    return df.withColumn("_parsed", F.struct(valid.alias("v"), doc.alias("d"))).select(
        *df.columns, F.col("_parsed.v").alias(valid_col), F.col("_parsed.d").alias(doc_col)
    )


def flatten(df: DataFrame, fields: list[JsonField], doc_col: str = "_doc") -> DataFrame:
    """Adds one typed column per field from the parsed document."""
    doc = F.col(doc_col)
    return df.withColumns({f.name: f.extract(doc, f.path) for f in fields})


def dead_letters(df: DataFrame, text_col: str, valid_col: str = "is_valid_json") -> DataFrame:
    """Invalid rows with ``error_type`` and ``error_message``."""
    return df.filter(~F.col(valid_col)).withColumn(
        "error_type", dead_letter_type(F.col(text_col), F.col(valid_col))
    ).withColumn("error_message", F.lit(DEAD_LETTER_MESSAGE))


def object_paths(doc: Column, max_depth: int = 3) -> Column:
    """Array of the object-key paths (``$.a.b``) of a document, down to ``max_depth`` keys.

    Keys inside arrays are not listed. Built from nested ``transform`` over
    ``map<string, variant>`` views of each object level, all inside the JVM.
    """

    def level(v: Column, prefix: Column, depth: int) -> Column:
        entries = F.map_entries(F.try_variant_get(v, "$", "map<string,variant>"))
        entries = F.coalesce(entries, F.array().cast("array<struct<key:string,value:variant>>"))

        def here(e: Column) -> Column:
            return F.array(F.concat(prefix, F.lit("."), e["key"]))

        if depth == 1:
            return F.flatten(F.transform(entries, here))

        def below(e: Column) -> Column:
            path = F.concat(prefix, F.lit("."), e["key"])
            return F.concat(F.array(path), level(e["value"], path, depth - 1))

        return F.flatten(F.transform(entries, below))

    return level(doc, F.lit("$"), max_depth)


def key_registry(docs: DataFrame, known_leaves: list[str], doc_col: str = "_doc", max_depth: int = 3) -> DataFrame:
    """(path, doc_count, known, missing_count) over valid documents.

    ``known`` covers the whitelisted leaf paths and their parent objects; whitelisted
    paths that never occur still get a row. ``missing_count`` is reported for known leaves.
    """
    spark = docs.sparkSession
    paths = F.array_distinct(object_paths(F.col(doc_col), max_depth))
    seen = docs.select(F.explode(paths).alias("path")).groupBy("path").agg(F.count("*").alias("doc_count"))
    parents = set()
    for leaf in known_leaves:
        parts = leaf.split(".")
        for i in range(2, len(parts)):
            parents.add(".".join(parts[:i]))
    known = spark.createDataFrame(
        [(p, True) for p in known_leaves] + [(p, False) for p in sorted(parents - set(known_leaves))],
        "path string, is_leaf boolean",
    )
    # One row, so that the paths stay spread over tasks however many there are.
    total = docs.agg(F.count("*")).scalar()
    registry = seen.join(F.broadcast(known), "path", "full").withColumn("_n", total)
    return registry.select(
        "path",
        F.coalesce("doc_count", F.lit(0)).cast("bigint").alias("doc_count"),
        F.col("is_leaf").isNotNull().alias("known"),
        F.when(F.col("is_leaf"), F.coalesce(F.col("_n"), F.lit(0)) - F.coalesce("doc_count", F.lit(0)))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("missing_count"),
    )
