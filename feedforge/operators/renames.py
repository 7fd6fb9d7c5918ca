"""Renamed JSON keys, found by the values that an unknown path shares with a known one.

For each unknown path the values with the smallest hashes are kept: a min-wise sample of its
distinct values, of bounded size and the same whatever the order of the rows. Looking the sample up
among the known paths' values estimates how much of the unknown path's values the known one has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedforge.functions.json import NUMERIC_KINDS
from feedforge.session import ensure_checkpoint_dir

SAMPLE = 4096
NO_LEAVES = "array<struct<path:string,value:bigint>>"


def scalar_leaves(doc: Column, max_depth: int = 3) -> Column:
    """(path, value) of the strings, numbers and booleans of a document; ``value`` is a hash.

    Numbers are equal by value however they are written. Values inside arrays are not listed.
    """

    def level(v: Column, prefix: Column, depth: int) -> Column:
        entries = F.map_entries(F.try_variant_get(v, "$", "map<string,variant>"))

        def leaves(entry: Column) -> Column:
            path, value = F.concat(prefix, F.lit("."), entry["key"]), entry["value"]
            kind = F.schema_of_variant(value)
            number = F.try_variant_get(value, "$", "double") + F.lit(0.0)
            hashed = F.when(kind.rlike(NUMERIC_KINDS), F.xxhash64(F.lit("number"), number)).when(
                kind.isin("STRING", "BOOLEAN"), F.xxhash64(kind, F.try_variant_get(value, "$", "string"))
            )
            own = F.array(F.struct(path.alias("path"), hashed.alias("value")))
            below = level(value, path, depth - 1) if depth > 1 else F.array().cast(NO_LEAVES)
            return F.when(hashed.isNotNull(), own).when(kind.startswith("OBJECT"), below).otherwise(F.array().cast(NO_LEAVES))

        return F.coalesce(F.flatten(F.transform(entries, leaves)), F.array().cast(NO_LEAVES))

    return level(doc, F.lit("$"), max_depth)


def propose_renames(
    docs: DataFrame, known_paths: list[str], doc_col: str = "_doc", max_together: float = 0.05, min_overlap: float = 0.5
) -> DataFrame:
    """(known_path, candidate_path, candidate_docs, value_overlap) of unknown paths that may be renamed known ones.

    A renamed key replaces the old one, so at most ``max_together`` of the documents with the candidate may
    have the known path as well; and at least ``min_overlap`` of its distinct values must occur under the known path.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    leaves = docs.select(scalar_leaves(F.col(doc_col)).alias("leaves")).checkpoint()
    is_known = F.col("leaf.path").isin(known_paths)
    has = lambda path: F.array_contains(F.col("leaves.path"), path).cast("int")
    held = leaves.select(F.struct(*[has(p).alias(f"k{i}") for i, p in enumerate(known_paths)]).alias("has"), F.explode("leaves").alias("leaf"))
    together = held.filter(~is_known).groupBy(F.col("leaf.path").alias("candidate_path")).agg(
        F.count("*").alias("candidate_docs"), *[F.sum(f"has.k{i}").alias(f"k{i}") for i in range(len(known_paths))]
    )
    pairs = F.explode(F.array(*[F.struct(F.lit(p).alias("known_path"), F.col(f"k{i}").alias("both")) for i, p in enumerate(known_paths)]))
    pairs = together.select("candidate_path", "candidate_docs", pairs.alias("pair")).select("candidate_path", "candidate_docs", "pair.*")
    pairs = pairs.filter(F.col("both") <= F.col("candidate_docs") * max_together)

    values = leaves.select(F.explode("leaves").alias("leaf")).select(is_known.alias("known"), "leaf.path", "leaf.value").distinct().checkpoint()
    place = F.row_number().over(Window.partitionBy("path").orderBy("value"))
    sample = values.filter("NOT known").withColumn("place", place).filter(F.col("place") <= SAMPLE)
    sizes = sample.groupBy(F.col("path").alias("candidate_path")).agg(F.count("*").alias("size"))
    of_known = values.filter("known").select(F.col("path").alias("known_path"), "value")
    shared = sample.join(of_known, "value").groupBy(F.col("path").alias("candidate_path"), "known_path").agg(F.count("*").alias("shared"))
    found = pairs.join(shared, ["candidate_path", "known_path"]).join(sizes, "candidate_path")
    return found.withColumn("value_overlap", F.col("shared") / F.col("size")).filter(F.col("value_overlap") >= min_overlap).select(
        "known_path", "candidate_path", "candidate_docs", "value_overlap"
    )
