"""What the corpus operators share: reading documents, replacing columns, bounded samples."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from types import ModuleType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge._shipping import ship_by_value

ship_by_value(__name__)


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The corpus table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{root}/documents.parquet")


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query that is made and stored within this context as soon as it ends.

    Spark otherwise keeps them until the driver's garbage is collected. A task that still needs them makes them anew.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def kept_in_worker(key: str, make: Callable[[], object]) -> object:
    """What ``make`` returned for ``key`` in an earlier task of this Python process, or now.

    The modules of this package come anew with each task, so the value is kept in a module of its own.
    """
    kept = vars(sys.modules.setdefault("_kept_in_worker", ModuleType("_kept_in_worker")))
    return kept[key] if key in kept else kept.setdefault(key, make())


def with_struct(df: DataFrame, value: Column, names: dict[str, str]) -> DataFrame:
    """Add fields of the struct ``value`` as columns (``names``: field to column).

    A column of the same name that ``df`` already has is replaced. ``value`` is computed once.
    """
    kept = [F.col(f"`{c}`") for c in df.columns if c not in names.values()]
    held = df.select(F.struct(*kept).alias("row"), value.alias("made")) if kept else df.select(value.alias("made"))
    rows = [F.col("row")[c].alias(c) for c in df.columns if c not in names.values()]
    return held.select(*rows, *[F.col("made")[field].alias(c) for field, c in names.items()])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it.

    Spark evaluates what a lambda function closes over again for each element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def hashed_share(key: Column, seed: int = 0) -> Column:
    """A number from 0 to 1 that depends only on the key: a repeatable coin for sampling."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)


def balanced_sample(df: DataFrame, label: str, key: str, rows_per_label: int, seed: int = 0) -> DataFrame:
    """About ``rows_per_label`` rows of every label (all rows of a rarer one), chosen by ``key``."""
    counts = df.filter(F.col(label).isNotNull()).groupBy(label).count()
    share = counts.select(F.col(label), (F.lit(float(rows_per_label)) / F.col("count")).alias("_share"))
    return df.join(F.broadcast(share), label).filter(hashed_share(F.col(key), seed) < F.col("_share")).drop("_share")
