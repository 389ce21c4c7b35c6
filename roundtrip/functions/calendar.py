"""Date labels used by the period reports. All dates are UTC dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def month_label(ts: Column) -> Column:
    """``yyyyMM`` label of the UTC date, e.g. ``202603``."""
    return F.date_format(utc_date(ts), "yyyyMM")


def iso_week_label(ts: Column) -> Column:
    """ISO-8601 week-based year and week, e.g. ``202610``.

    2025-12-30 falls in ``202601`` and 2026-12-31 in ``202653``.
    """
    day = utc_date(ts)
    return F.format_string(
        "%04d%02d",
        F.extract(F.lit("YEAROFWEEK"), day),
        F.weekofyear(day),
    )
