"""Numeric helpers: exact rounding and guarded row-wise bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import col_of


def round_half_away(c: str | Column, scale: int = 0) -> Column:
    """Round half away from zero on the decimal value of ``c``.

    Doubles are turned into decimals first (by their shortest decimal text),
    so 1.005 rounds to 1.01 as written, not as its binary approximation.
    """
    return F.round(col_of(c).cast("decimal(38,10)"), scale)


def round_double(c: str | Column, scale: int) -> Column:
    return round_half_away(c, scale).cast("double")


def exact_mean(c: str | Column) -> Column:
    """Mean of a column taken on decimals (ten places are kept), so that
    rounding the result is exact."""
    return F.avg(col_of(c).cast("decimal(20,10)"))


def rounded_ratio(above: str | Column, below: str | Column, places: int = 0) -> Column:
    """``above / below`` of whole numbers (``below`` positive), rounded half away from
    zero in one step.  A division would round first, and could turn 0.4999... into a half."""
    a, b = (col_of(c).cast("decimal(38,0)") for c in (above, below))
    scaled = F.abs(a) * F.lit(10**places)
    # A remainder of at least half of the divisor rounds up.
    rest = scaled % b
    whole = ((scaled - rest) / b).cast("decimal(38,0)") + F.when(rest * 2 >= b, 1).otherwise(0)
    return F.signum(a) * whole.cast("double") / F.lit(10.0**places)


def least_strict(*cols: str | Column) -> Column:
    """Row-wise minimum that is NULL when any input is NULL."""
    cs = [col_of(c) for c in cols]
    any_null = F.lit(False)
    for c in cs:
        any_null = any_null | c.isNull()
    return F.when(any_null, F.lit(None)).otherwise(F.least(*cs))


def greatest_strict(*cols: str | Column) -> Column:
    cs = [col_of(c) for c in cols]
    any_null = F.lit(False)
    for c in cs:
        any_null = any_null | c.isNull()
    return F.when(any_null, F.lit(None)).otherwise(F.greatest(*cs))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Elapsed seconds between two wall times, with microsecond precision and
    without regard to the session's time zone."""
    return (col_of(later) - col_of(earlier)).cast("interval second").cast("decimal(20,6)").cast("double")
