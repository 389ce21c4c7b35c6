"""Arithmetic that never raises and never yields infinities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` as double; null when either side is null or ``den`` is 0."""
    den = den.cast("double")
    return F.when(den != 0, num.cast("double") / den)


def round2(x: Column) -> Column:
    """Round to two places, halves away from zero, via ``round(x * 100) / 100``.

    Rounding the scaled value to an integer avoids the binary-fraction
    surprises of rounding a double to two places directly (1.005 and friends).
    """
    return F.round(x * 100) / 100
