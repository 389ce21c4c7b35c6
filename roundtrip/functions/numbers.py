"""Decimal text as the broker sends it.

A number text is valid when, after trimming surrounding white space, it is an
optional sign, digits with an optional fraction (or a bare fraction), and an
optional exponent. Thousands separators, decimal commas, empty text, NaN and
infinities are not numbers. Valid texts are cast exactly: quantities to
``decimal(28,9)``, prices and equity to double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

QTY_TYPE = DecimalType(28, 9)
# Sums of quantities: wide enough for any realistic total, and narrow enough
# that subtracting two of them keeps all nine fractional digits.
SUM_QTY_TYPE = DecimalType(30, 9)

NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def is_number_text(text: Column) -> Column:
    """True when ``text`` is a readable number; null when ``text`` is null."""
    return text.rlike(NUMBER_PATTERN)


def number_is_bad(text: Column) -> Column:
    """True only for present text that is not a readable number."""
    return text.isNotNull() & ~F.coalesce(is_number_text(text), F.lit(False))


def any_bad_number(texts: Column) -> Column:
    """True when any present element of an array of number texts is
    unreadable. One lambda over one array keeps the plan small even when a
    row carries many number fields."""
    return F.coalesce(F.exists(texts, number_is_bad), F.lit(False))


def to_qty(text: Column, checked: bool = False) -> Column:
    """Readable number text as ``decimal(28,9)``, otherwise null.

    ``checked=True`` skips the pattern test for text already validated.
    """
    value = F.trim(text).try_cast(QTY_TYPE)
    return value if checked else F.when(is_number_text(text), value)


def to_double(text: Column, checked: bool = False) -> Column:
    """Readable number text as double, otherwise null."""
    value = F.trim(text).try_cast("double")
    return value if checked else F.when(is_number_text(text), value)


THOUSANDS = r"^\s*[+-]?[1-9][0-9]{0,2}(,[0-9]{3})+(\.[0-9]*)?([eE][+-]?[0-9]+)?\s*$"
DECIMAL_COMMA = r"^\s*[+-]?[0-9]+,[0-9]+([eE][+-]?[0-9]+)?\s*$"


def repaired_number(text: Column) -> Column:
    """Number text with the broker's known faults mended, else as it is.

    Blank text becomes null. Commas that split whole digits into thousands are
    dropped; any other single comma between digits is a decimal point.
    """
    return (F.when(is_number_text(text), text)
            .when(text.rlike(r"^\s*$"), F.lit(None).cast("string"))
            .when(text.rlike(THOUSANDS), F.replace(text, F.lit(","), F.lit("")))
            .when(text.rlike(DECIMAL_COMMA), F.replace(text, F.lit(","), F.lit(".")))
            .otherwise(text))
