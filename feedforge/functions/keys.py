"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*cols: Column, sep: str = "|") -> Column:
    """Lower hex MD5 of the values as text joined by ``sep``; NULL counts as empty text."""
    parts = [F.coalesce(c.cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws(sep, *parts))
