"""Numeric column expressions: guarded division, rounding and indicator flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num, den, scale: float = 1.0) -> Column:
    """Floating ratio ``scale * num / den``; NULL when the denominator is 0 or NULL."""
    r = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return r * F.lit(float(scale)) if scale != 1.0 else r


def positive_ratio(num, den, scale: float = 1.0) -> Column:
    """Ratio that is defined only for a positive denominator."""
    den = _col(den)
    return F.when(den > 0, safe_ratio(num, den, scale))


def pct_change(new, old) -> Column:
    """100 * (new - old) / old; NULL when ``old`` is 0 or missing."""
    return safe_ratio(_col(new) - _col(old), old, 100.0)


def int_divide(a, b) -> Column:
    """Truncating integer division of two counts; NULL for a zero divisor."""
    b = _col(b).cast("bigint")
    return F.when(b != 0, F.try_divide(_col(a).cast("bigint"), b).cast("bigint"))


def round_half_up(c, places: int = 0) -> Column:
    """SQL numeric rounding: ties away from zero."""
    return F.round(_col(c), places)


def round_half_even(c, places: int = 0) -> Column:
    """Banker's rounding, as NumPy and pandas round."""
    return F.bround(_col(c), places)


def decimal_mean(c, places: int) -> Column:
    """Mean rounded half away from zero, averaged in exact decimal arithmetic (as SQL
    NUMERIC does), so a mean that is exactly on a half rounds up whatever the sum order."""
    return F.round(F.avg(_col(c).cast("decimal(28,8)")), places).cast("double")


def null_flag(c, present: bool = False) -> Column:
    """0/1 indicator: 1 when the value is missing (or, with ``present=True``, when it is present)."""
    c = _col(c)
    return (c.isNotNull() if present else c.isNull()).cast("int")
