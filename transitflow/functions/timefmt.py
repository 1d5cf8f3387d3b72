"""Instants and local calendar fields.

Feed timestamps are ISO-8601 text with a ``Z`` or ``+HH:MM`` offset.  They are
parsed once into an instant (``TimestampType``).  Local fields (hour, date,
minute of day) are derived from epoch arithmetic on that instant plus the
service's fixed UTC offset, so they never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Service-local time of the network: UTC+02:00, no daylight saving.
SERVICE_UTC_OFFSET_MINUTES = 120

# Date, 'T', time with optional fraction, then 'Z' or a signed HH:MM offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"

_MICROS_PER_MINUTE = 60 * 1_000_000
_MICROS_PER_HOUR = 60 * _MICROS_PER_MINUTE
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str) -> Column:
    """ISO-8601 text with an offset to an instant; anything else gives NULL."""
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT_PATTERN), t.try_cast("timestamp"))


def local_micros(instant: Column | str, offset_minutes: int = SERVICE_UTC_OFFSET_MINUTES) -> Column:
    """Microseconds since the epoch on the local wall clock."""
    return F.unix_micros(_col(instant)) + F.lit(offset_minutes * _MICROS_PER_MINUTE)


def local_date(instant: Column | str, offset_minutes: int = SERVICE_UTC_OFFSET_MINUTES) -> Column:
    days = F.floor(local_micros(instant, offset_minutes) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def local_hour(instant: Column | str, offset_minutes: int = SERVICE_UTC_OFFSET_MINUTES) -> Column:
    m = F.pmod(local_micros(instant, offset_minutes), F.lit(_MICROS_PER_DAY))
    return F.floor(m / F.lit(_MICROS_PER_HOUR)).cast("int")


def local_minutes_of_day(instant: Column | str, offset_minutes: int = SERVICE_UTC_OFFSET_MINUTES) -> Column:
    """hour * 60 + minute of the local clock; seconds are dropped."""
    m = F.pmod(local_micros(instant, offset_minutes), F.lit(_MICROS_PER_DAY))
    return F.floor(m / F.lit(_MICROS_PER_MINUTE)).cast("int")


def is_weekend(date_col: Column | str) -> Column:
    """1 on Saturday and Sunday, else 0 (also 0 for a NULL date)."""
    return F.when(F.dayofweek(_col(date_col)).isin(1, 7), 1).otherwise(0).cast("int")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference of two instants in seconds, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def clock_text(minutes: Column | str) -> Column:
    """Mean minute of day to zero-padded 'HH:MM', both parts floored."""
    m = _col(minutes)
    hh = F.floor(m / 60).cast("int").cast("string")
    mm = F.floor(m % 60).cast("int").cast("string")
    return F.concat(F.lpad(hh, 2, "0"), F.lit(":"), F.lpad(mm, 2, "0"))


def calendar_columns(instant: Column | str, offset_minutes: int = SERVICE_UTC_OFFSET_MINUTES) -> dict[str, Column]:
    """The local calendar fields used by every report, keyed by output name."""
    d = local_date(instant, offset_minutes)
    return {
        "hour": local_hour(instant, offset_minutes),
        "date_key": d,
        "day_of_week": F.dayofweek(d),
        "month": F.month(d),
        "minutes_of_day": local_minutes_of_day(instant, offset_minutes),
        "is_weekend": is_weekend(d),
    }
