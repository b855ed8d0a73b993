"""Money expressions.

Sources store money as binary floats in major units. Reports take each amount to
exact cents (``decimal(18,2)``) before summing, and round half to even (``bround``)
at the stages where a rounded figure is shown.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
RATE = DecimalType(18, 8)
PERCENT = DecimalType(7, 2)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def cents(col: Column | str) -> Column:
    """A float amount in major units as exact cents."""
    return _c(col).cast(MONEY)


def money(col: Column | str) -> Column:
    """Any exact amount (e.g. a decimal sum) back to ``decimal(18,2)``."""
    return _c(col).cast(MONEY)


def round_cents(col: Column | str) -> Column:
    """Round half to even to cents and type as money."""
    return F.bround(_c(col), 2).cast(MONEY)


def sum_money(col: Column | str) -> Column:
    """Exact sum of cents; null when every input is null."""
    return F.sum(cents(col)).cast(MONEY)


def convert(amount: Column, rate: Column) -> Column:
    """``amount * rate`` rounded half to even to cents.

    Operands are narrowed first so the product keeps full scale instead of being
    rounded by Spark's decimal precision cap.
    """
    return F.bround(amount.cast(MONEY) * rate.cast(RATE), 2).cast(MONEY)


def whole_quotient(part: Column, unit: Column) -> Column:
    """``part / unit`` of two whole decimals, rounded half to even; null when ``unit`` is 0.

    Rounded once, from the whole quotient and the remainder, as a decimal division would round before.
    """
    unit = F.nullif(unit, F.lit(0).cast(DecimalType(28, 0)))
    rest = F.abs(part) % unit
    quotient = ((F.abs(part) - rest) / unit).cast(DecimalType(20, 0))
    up = (2 * rest > unit) | ((2 * rest == unit) & (quotient % 2 == 1))
    return (quotient + F.when(up, F.lit(1)).otherwise(F.lit(0))) * F.when(part < 0, F.lit(-1)).otherwise(F.lit(1))


def percentage(part: Column, whole: Column) -> Column:
    """``round(100 * part / whole, 2)`` half to even; null when ``whole`` is 0."""
    scaled = (part.cast(DecimalType(26, 2)) * F.lit(1_000_000)).cast(DecimalType(32, 0))
    unit = (whole.cast(DecimalType(26, 2)) * F.lit(100)).cast(DecimalType(28, 0))
    return (whole_quotient(scaled, unit) / 100).cast(PERCENT)


def convert_back(amount: Column, rate: Column) -> Column:
    """``amount / rate`` rounded half to even to cents; null when ``rate`` is 0."""
    scaled = (amount.cast(MONEY) * F.lit(10_000_000_000)).cast(DecimalType(30, 0))
    return (whole_quotient(scaled, (rate.cast(RATE) * F.lit(100_000_000)).cast(DecimalType(28, 0))) / 100).cast(MONEY)


def dollar_label(col: Column | str) -> Column:
    """Whole dollars with thousands separators, rounded half to even: ``$1,234,568``."""
    return F.concat(F.lit("$"), F.format_number(F.bround(_c(col).cast(MONEY), 0), 0))
