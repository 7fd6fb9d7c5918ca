"""Row-exact comparison of a table with its copy.

Checksums that don't depend on row order are compared per bucket of the key first; only the rows of
buckets that differ are shuffled and compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.session import ensure_checkpoint_dir

MISSING, EXTRA, REPEATED, CHANGED = "missing", "extra", "repeated", "changed"


def row_hash(columns: list[str]) -> Column:
    """64-bit hash of a row; which of its values are NULL counts too."""
    return F.xxhash64(*columns, F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in columns]))


def differing_buckets(original: DataFrame, copy: DataFrame, key: str, buckets: int) -> list[int]:
    """Buckets of the key whose rows are not the same bag on both sides."""
    columns, half = original.columns, F.lit(0xFFFFFFFF)

    def checksums(df: DataFrame) -> DataFrame:
        h = df.select(bucket_of(key, buckets).alias("bucket"), row_hash(columns).alias("h"))
        sums = [F.sum(F.col("h").bitwiseAND(half)), F.sum(F.shiftrightunsigned("h", 32)), F.bit_xor("h"), F.count("*")]
        return h.groupBy("bucket").agg(F.struct(*sums).alias("sums"))

    found = checksums(original).unionAll(checksums(copy)).groupBy("bucket").agg(F.collect_list("sums").alias("sides"))
    same = (F.size("sides") == 2) & (F.col("sides")[0] == F.get("sides", F.lit(1)))
    return [row["bucket"] for row in found.filter(~same).select("bucket").collect()]


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def compare_tables(original: DataFrame, copy: DataFrame, key: str, buckets: int = 4096) -> DataFrame:
    """(key, original_rows, copy_rows, difference, changed_columns) for each key whose rows differ.

    Both tables have the same columns. Values are compared exactly, NULLs as equal, repeated rows by their number.
    ``difference`` is missing (no row in the copy), extra (none in the original), repeated (the same rows, not
    equally often) or changed; then ``changed_columns`` names the columns whose distinct values differ.
    """
    ensure_checkpoint_dir(original.sparkSession)
    columns = original.columns
    chosen = bucket_of(key, buckets).isin(differing_buckets(original, copy, key, buckets))
    sides = [df.filter(chosen).select(*columns, F.lit(n).alias("_side")) for n, df in enumerate((original, copy))]
    rows = sides[0].unionByName(sides[1]).groupBy(*columns).agg(
        F.count_if(F.col("_side") == 0).alias("_here"), F.count_if(F.col("_side") == 1).alias("_there")
    ).checkpoint()
    here, there = F.col("_here"), F.col("_there")
    keys = rows.groupBy(key).agg(
        F.sum(here).alias("original_rows"), F.sum(there).alias("copy_rows"),
        F.bool_or(here != there).alias("_differs"), F.bool_or((here == 0) | (there == 0)).alias("_other_rows"),
    ).filter("_differs")
    difference = F.when(F.col("copy_rows") == 0, MISSING).when(F.col("original_rows") == 0, EXTRA).when(F.col("_other_rows"), CHANGED).otherwise(REPEATED)
    keys = keys.select(F.col(key).alias("_key"), "original_rows", "copy_rows", difference.alias("difference")).checkpoint()

    # Columns of changed keys: a value counts as changed if only one side has it.
    changed = rows.join(keys.filter(F.col("difference") == CHANGED).select("_key"), F.col(key).eqNullSafe(F.col("_key")))
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), row_hash([c]).alias("value")) for c in columns]))
    values = changed.select("_key", values.alias("v"), (here > 0).alias("here"), (there > 0).alias("there"))
    one_sided = values.groupBy("_key", "v").agg(F.bool_or("here").alias("here"), F.bool_or("there").alias("there")).filter("here != there")
    names = one_sided.groupBy(F.col("_key").alias("_of")).agg(F.array_sort(F.collect_set("v.column")).alias("changed_columns"))
    return keys.join(names, F.col("_key").eqNullSafe(F.col("_of")), "left").select(
        F.col("_key").alias(key), "original_rows", "copy_rows", "difference",
        F.coalesce("changed_columns", F.array().cast("array<string>")).alias("changed_columns"),
    )
