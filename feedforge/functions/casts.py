"""Non-raising casts with shape checks (Spark's casts accept more than sources mean)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedforge.functions.text import strip_ws

DIGITS = r"^[0-9]+$"
SIGNED_DIGITS = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def digits_to_long(c: Column) -> Column:
    """Trimmed text of digits only as a long; NULL otherwise or when it overflows."""
    s = strip_ws(c.cast("string"))
    return F.when(s.rlike(DIGITS), s.try_cast("bigint"))


def numeric_text_to_double(c: Column) -> Column:
    """Trimmed ``[-]digits[.digits]`` text as a double; NULL for any other shape."""
    s = strip_ws(c.cast("string"))
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast("double"))


def _guarded(c: Column, target: T.DataType) -> Column:
    if isinstance(target, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        s = strip_ws(c.cast("string"))
        return F.when(s.rlike(SIGNED_DIGITS), s.try_cast(target))
    if isinstance(target, T.BooleanType):
        s = F.lower(strip_ws(c.cast("string")))
        return F.when(s == "true", F.lit(True)).when(s == "false", F.lit(False))
    if isinstance(target, (T.DoubleType, T.FloatType, T.DecimalType)):
        s = strip_ws(c.cast("string"))
        return F.when(s.rlike(DECIMAL_TEXT), s.try_cast(target))
    if isinstance(target, T.DateType):
        s = strip_ws(c.cast("string"))
        return F.when(s.rlike(DATE_TEXT), s.try_cast(target))
    return c.try_cast(target)


def safe_cast_with_default(c: Column, target: str | T.DataType, default=None) -> Column:
    """Cast that never raises: failures and NULL inputs both give ``default``.

    Text is checked for the target's shape first, so ``'1.0'`` is not a long, ``'y'`` is
    not a boolean and ``'2020'`` is not a date.
    """
    dtype = T.DataType.fromDDL(target) if isinstance(target, str) else target
    cast = _guarded(c, dtype)
    if default is None:
        return cast
    return F.coalesce(cast, F.lit(default).cast(dtype))
