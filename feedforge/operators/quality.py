"""Data-quality rules: declared assertions evaluated as Spark aggregations.

Row-level rules of one table (not-null, expressions) are fused into a single
aggregation, so a table is scanned once for all of them. Key rules (unique, accepted
values, relationships) need one shuffle each. Every rule can also produce its failing
rows, for storage next to the report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
RELATIONSHIPS = "relationships"
EXPRESSION = "expression_is_true"

ERROR = "error"
WARN = "warn"

REPORT_COLUMNS = ["table_name", "column_name", "test", "failures", "severity", "status"]


@dataclass(frozen=True)
class Rule:
    """One assertion on ``table.column``.

    ``predicate`` (expressions) must hold on every row, NULL passing; ``values`` lists the
    accepted values; ``parent`` names the referenced ``(table, column)``.
    """

    table: str
    column: str
    test: str
    severity: str = ERROR
    predicate: Column | None = None
    values: tuple = ()
    parent: tuple[str, str] | None = None
    name: str | None = None

    @property
    def rule_id(self) -> str:
        return f"{self.table}.{self.column}.{self.name or self.test}"


def _status(failures: Column, severity: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(severity)


def _row_failure(rule: Rule) -> Column:
    c = F.col(rule.column)
    if rule.test == NOT_NULL:
        return c.isNull()
    if rule.test == EXPRESSION:
        return F.coalesce(~rule.predicate, F.lit(False))
    if rule.test == ACCEPTED_VALUES:
        return F.coalesce(~c.isin(*rule.values), F.lit(False))
    raise ValueError(rule.test)


def _row_level(rule: Rule) -> bool:
    return rule.test in (NOT_NULL, EXPRESSION)


def failing_row_counts(rules: list[Rule]) -> list[Column]:
    """How many rows break each rule that a row can break by itself, as aggregates named by ``rule_id``.

    They can be observed while a table is written, so that only broken rules need to read it for their failing rows.
    """
    return [F.count_if(_row_failure(r)).alias(r.rule_id) for r in rules if _row_level(r) or r.test == ACCEPTED_VALUES]


def _report_row(rule: Rule, failures: Column) -> list[Column]:
    return [
        F.lit(rule.table).alias("table_name"),
        F.lit(rule.column).alias("column_name"),
        F.lit(rule.name or rule.test).alias("test"),
        failures.cast("bigint").alias("failures"),
        F.lit(rule.severity).alias("severity"),
    ]


def _key_rule_failures(rule: Rule, tables: dict[str, DataFrame]) -> DataFrame:
    df = tables[rule.table]
    c = F.col(rule.column)
    if rule.test == UNIQUE:
        return df.filter(c.isNotNull()).groupBy(c).count().filter(F.col("count") > 1).agg(
            F.count("*").alias("n")
        )
    if rule.test == ACCEPTED_VALUES:
        return df.filter(c.isNotNull() & ~c.isin(*rule.values)).select(c).distinct().agg(
            F.count("*").alias("n")
        )
    if rule.test == RELATIONSHIPS:
        ptable, pcol = rule.parent
        parent = tables[ptable].select(F.col(pcol).alias("_parent")).distinct()
        return df.filter(c.isNotNull()).join(parent, c == F.col("_parent"), "left_anti").agg(
            F.count("*").alias("n")
        )
    raise ValueError(rule.test)


def quality_report(tables: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """(table_name, column_name, test, failures, severity, status) per rule."""
    parts: list[DataFrame] = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        if _row_level(r):
            by_table.setdefault(r.table, []).append(r)
    for table, row_rules in by_table.items():
        counts = tables[table].agg(
            *[F.count_if(_row_failure(r)).alias(f"r{i}") for i, r in enumerate(row_rules)]
        )
        rows = F.array(*[F.struct(*_report_row(r, F.col(f"r{i}"))) for i, r in enumerate(row_rules)])
        parts.append(counts.select(F.explode(rows).alias("r")).select("r.*"))
    for r in rules:
        if not _row_level(r):
            parts.append(_key_rule_failures(r, tables).select(*_report_row(r, F.col("n"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", _status(F.col("failures"), F.col("severity")))


def report_of_failures(failures: DataFrame, rules: list[Rule]) -> DataFrame:
    """``quality_report`` from the rows that ``failing_rows`` found, best once they are stored: no table is read again."""
    declared = [(r.rule_id, r.table, r.column, r.name or r.test, r.severity) for r in rules]
    declared = failures.sparkSession.createDataFrame(declared, "rule string, table_name string, column_name string, test string, severity string")
    counts = failures.groupBy("rule_id").agg(F.count("*").alias("n"))
    report = declared.join(counts, F.col("rule") == F.col("rule_id"), "left").withColumn("failures", F.coalesce("n", F.lit(0).cast("bigint")))
    return report.withColumn("status", _status(F.col("failures"), F.col("severity"))).select(*REPORT_COLUMNS)


def failing_rows(tables: dict[str, DataFrame], rules: list[Rule], keys: dict[str, str]) -> DataFrame:
    """(rule_id, failing_key, n): one row per failing row, or per failing distinct value.

    Row rules and relationships report the table's key column (``keys[table]``) as text;
    value rules report the offending value with the number of rows carrying it. A table is
    read once for all its row rules.
    """
    if not rules:
        return next(iter(tables.values())).sparkSession.createDataFrame([], "rule_id string, failing_key string, n bigint")
    parts = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        if _row_level(r):
            by_table.setdefault(r.table, []).append(r)
    for table, row_rules in by_table.items():
        failed = F.array_compact(F.array(*[F.when(_row_failure(r), F.lit(r.rule_id)) for r in row_rules]))
        key = F.col(keys[table]).cast("string").alias("failing_key")
        parts.append(tables[table].select(F.explode(failed).alias("rule_id"), key, F.lit(1).cast("bigint").alias("n")))
    for r in rules:
        if _row_level(r):
            continue
        df = tables[r.table]
        c = F.col(r.column)
        rid = F.lit(r.rule_id).alias("rule_id")
        if r.test == UNIQUE:
            part = (
                df.filter(c.isNotNull()).groupBy(c).agg(F.count("*").alias("n")).filter(F.col("n") > 1)
                .select(rid, c.cast("string").alias("failing_key"), "n")
            )
        elif r.test == ACCEPTED_VALUES:
            part = (
                df.filter(c.isNotNull() & ~c.isin(*r.values)).groupBy(c).agg(F.count("*").alias("n"))
                .select(rid, c.cast("string").alias("failing_key"), "n")
            )
        else:
            ptable, pcol = r.parent
            parent = tables[ptable].select(F.col(pcol).alias("_parent")).distinct()
            part = df.filter(c.isNotNull()).join(parent, c == F.col("_parent"), "left_anti").select(
                rid, F.col(keys[r.table]).cast("string").alias("failing_key"), F.lit(1).cast("bigint").alias("n")
            )
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class QualityCheckFailed(RuntimeError):
    """An error-severity rule failed."""


def raise_on_errors(report: DataFrame) -> None:
    errors = report.filter(F.col("status") == ERROR).collect()
    if errors:
        names = ", ".join(f"{r.table_name}.{r.column_name}.{r.test}={r.failures}" for r in errors)
        raise QualityCheckFailed(f"quality rules failed: {names}")


def require_unique_not_null(df: DataFrame, column: str, table: str) -> None:
    """Raise unless ``column`` is never NULL and never repeated."""
    rules = [Rule(table, column, NOT_NULL), Rule(table, column, UNIQUE)]
    raise_on_errors(quality_report({table: df}, rules))


def checks_table(values: dict[str, DataFrame], rules: dict[str, Column]) -> DataFrame:
    """(check, value, ok) rows from one-row count frames and the equalities they must meet.

    The counts are stacked as rows and folded into one row by a global aggregate, so the
    equalities can compare them without joining frames to each other.
    """
    stacked = None
    for name, part in values.items():
        part = part.select(F.lit(name).alias("check"), F.col("v").cast("bigint").alias("v"))
        stacked = part if stacked is None else stacked.unionByName(part)
    wide = stacked.agg(*[F.max(F.when(F.col("check") == n, F.col("v"))).alias(n) for n in values])
    rows = F.array(
        *[
            F.struct(F.lit(n).alias("check"), F.col(n).alias("value"), rules.get(n, F.lit(True)).alias("ok"))
            for n in values
        ]
    )
    return wide.select(F.explode(rows).alias("c")).select("c.*")
