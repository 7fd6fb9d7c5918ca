"""Calendar keys derived from local wall-clock times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_parts(ts: Column, prefix: str) -> dict[str, Column]:
    """``<prefix>_year``, ``_month``, ``_day`` as longs from a timestamp."""
    return {
        f"{prefix}_year": F.year(ts).cast("bigint"),
        f"{prefix}_month": F.month(ts).cast("bigint"),
        f"{prefix}_day": F.dayofmonth(ts).cast("bigint"),
    }


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later`` (dates or times), as a long."""
    return F.datediff(F.to_date(later), F.to_date(earlier)).cast("bigint")
