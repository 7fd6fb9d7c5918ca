"""Survivorship: pick one value per attribute for each resolved identity.

Everything is one ``groupBy`` with ``max_by`` over an ordering struct, so Spark
aggregates partially before the shuffle; an identity holding a third of all records
is never gathered into one task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SurvivorshipRules:
    """Which column gets which rule; ``order`` ranks records, greatest first."""

    order: tuple[str, ...]
    first_non_null: tuple[str, ...] = ()
    first: tuple[str, ...] = ()
    earliest: tuple[str, ...] = ()
    latest: tuple[str, ...] = ()
    listed: dict[str, str] = field(default_factory=dict)
    list_separator: str = ", "
    count_as: str = "source_record_count"


def sorted_distinct_list(c: Column, sep: str) -> Column:
    """Distinct non-NULL values sorted ascending and joined; NULL when there are none."""
    values = F.array_sort(F.collect_set(c))
    return F.when(F.size(values) > 0, F.array_join(values, sep))


def survivorship_aggregates(rules: SurvivorshipRules) -> list[Column]:
    order = F.struct(*[F.col(c) for c in rules.order])
    aggs: list[Column] = []
    for c in rules.first_non_null:
        aggs.append(F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c))
    for c in rules.first:
        aggs.append(F.max_by(F.col(c), order).alias(c))
    for c in rules.earliest:
        aggs.append(F.min(c).alias(c))
    for c in rules.latest:
        aggs.append(F.max(c).alias(c))
    for out, c in rules.listed.items():
        aggs.append(sorted_distinct_list(F.col(c), rules.list_separator).alias(out))
    aggs.append(F.count("*").alias(rules.count_as))
    return aggs


def survive(members: DataFrame, key: str, rules: SurvivorshipRules) -> DataFrame:
    """One row per ``key`` with the surviving values; members are distinct records."""
    return members.groupBy(key).agg(*survivorship_aggregates(rules))
