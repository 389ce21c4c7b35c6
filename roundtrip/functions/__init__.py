"""Column expressions shared by the operators. All run inside the JVM."""

from roundtrip.functions.numbers import (
    QTY_TYPE, SUM_QTY_TYPE, is_number_text, number_is_bad, to_double, to_qty)
from roundtrip.functions.calendar import (
    iso_week_label, month_label, utc_date)
from roundtrip.functions.arith import round2, safe_div

__all__ = [
    "QTY_TYPE", "SUM_QTY_TYPE", "is_number_text", "number_is_bad", "to_double",
    "to_qty", "iso_week_label", "month_label", "utc_date", "round2",
    "safe_div",
]
