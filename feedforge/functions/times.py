"""Time normalisation to a local wall clock, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedforge.functions.text import strip_ws

LOCAL_ZONE = "Asia/Riyadh"

ZONELESS_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"
ZONED_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})$"
)
DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def instant_to_local(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """Wall clock in ``zone`` of an instant (``timestamp``), whatever the session zone is."""
    utc_wall = F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch_ntz())
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def wall_clock_micros(wall: Column) -> Column:
    """Microseconds since the epoch of a ``timestamp_ntz`` read as UTC, as a long.

    Spark's difference functions pass ``timestamp_ntz`` through the session zone, which
    moves wall-clock times inside a daylight-saving gap; reading the text with an
    explicit ``Z`` does not.
    """
    return F.unix_micros(F.concat(wall.cast("string"), F.lit("Z")).cast("timestamp"))


def wall_clock_as_instant(wall: Column) -> Column:
    """A ``timestamp_ntz`` as the ``timestamp`` with the same digits in UTC."""
    return F.timestamp_micros(wall_clock_micros(wall))


def local_to_instant(wall: Column, zone: str = LOCAL_ZONE) -> Column:
    """The instant (``timestamp``) of a wall clock (``timestamp_ntz``) in ``zone``."""
    return wall_clock_as_instant(F.convert_timezone(F.lit(zone), F.lit("UTC"), wall))


def whole_units_between(earlier: Column, later: Column, unit_micros: int) -> Column:
    """Whole units (truncated toward zero) from one wall clock to another, as a long."""
    return ((wall_clock_micros(later) - wall_clock_micros(earlier)) / F.lit(unit_micros)).cast("bigint")


def to_local_time(c: Column, zone: str = LOCAL_ZONE, source_zone: str = "UTC") -> Column:
    """Local wall clock (``timestamp_ntz``) from text in any of the feeds' shapes.

    * date and time without a zone (space or ``T``, optional fraction): read in
      ``source_zone`` and shifted to ``zone``;
    * with ``Z`` or an offset: the instant, shown in ``zone``;
    * date only: midnight, not shifted;
    * anything else (blank, ``null``, ``0000-00-00``, ``TZ``): NULL. Never raises.
    """
    s = strip_ws(c.cast("string"))
    zoneless = F.convert_timezone(F.lit(source_zone), F.lit(zone), s.try_cast("timestamp_ntz"))
    zoned = instant_to_local(s.try_cast("timestamp"), zone)
    date_only = s.try_cast("date").cast("timestamp_ntz")
    return (
        F.when(s.rlike(ZONELESS_TIME), zoneless)
        .when(s.rlike(ZONED_TIME), zoned)
        .when(s.rlike(DATE_ONLY), date_only)
    )
