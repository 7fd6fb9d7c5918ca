"""Type contracts: an ordered list of typed fields applied in one ``select``.

A contract turns a raw extract into typed columns, flags rows whose required fields are
missing or unparseable, and lists the reasons. The parsers look at the column's
physical type, so the same contract applies to text exports and to typed ones.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedforge.functions.text import DEFAULT_SENTINELS, nullify_sentinels

Parser = Callable[[Column, T.DataType], Column]


@dataclass(frozen=True)
class Field:
    """One output column: source column, target name, parser, and reject reason if required."""

    source: str
    target: str
    parse: Parser
    reason: str | None = None


@dataclass(frozen=True)
class Contract:
    fields: tuple[Field, ...]
    sentinels: tuple[str, ...] = DEFAULT_SENTINELS
    reasons_column: str = "reject_reasons"
    valid_column: str = "is_valid_record"
    extra: tuple[str, ...] = field(default_factory=tuple)


def apply_contract(df: DataFrame, contract: Contract) -> DataFrame:
    """Typed columns in contract order, plus the validity flag and sorted reject reasons."""
    types = {f.name: f.dataType for f in df.schema.fields}
    typed: dict[str, Column] = {}
    for fld in contract.fields:
        src = F.col(fld.source)
        dtype = types[fld.source]
        if isinstance(dtype, T.StringType):
            src = nullify_sentinels(src, contract.sentinels)
        typed[fld.target] = fld.parse(src, dtype)
    cols = [typed[f.target].alias(f.target) for f in contract.fields]
    out = df.select(*cols, *contract.extra)
    # Judged by the typed columns, so that no value is parsed again for its verdict.
    required = sorted((f.reason, f.target) for f in contract.fields if f.reason)
    found = F.array(*[F.when(F.col(target).isNull(), F.lit(reason)) for reason, target in required])
    reasons = F.array_except(found, F.array(F.lit(None).cast("string")))
    valid = reduce(and_, [F.col(target).isNotNull() for _, target in required], F.lit(True))
    return out.select("*", valid.alias(contract.valid_column), reasons.alias(contract.reasons_column))


def split_accepted(staged: DataFrame, contract: Contract) -> tuple[DataFrame, DataFrame]:
    """(accepted rows without the validity columns, rejected rows)."""
    kept = [c for c in staged.columns if c not in (contract.valid_column, contract.reasons_column)]
    # A plain filter would be moved below the parsing and parse every value twice, once for the verdict.
    rows = F.array(F.when(F.col(contract.valid_column), F.struct(*kept)))
    accepted = staged.select(F.explode(rows).alias("row")).filter("row IS NOT NULL").select("row.*")
    rejected = staged.filter(~F.col(contract.valid_column))
    return accepted, rejected
