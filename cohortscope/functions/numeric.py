"""Numeric column expressions: rounding modes, week buckets, lateness and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, places: int) -> Column:
    """Scale, round half to even, unscale: the rounding of array libraries on doubles.

    ``0.125`` gives ``0.12`` and ``0.545`` gives ``0.55`` because the scaled double is what gets
    rounded, not the decimal text.
    """
    scale = float(10 ** places)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def round_half_up(c: str | Column, places: int) -> Column:
    """Round half away from zero on the decimal value of the double (SQL ``ROUND``)."""
    return F.round(_col(c).cast("double"), places)


def percent(numerator: str | Column, denominator: str | Column, places: int = 2) -> Column:
    """``100 * n / d`` rounded half away from zero; NULL when ``d`` is 0 or NULL."""
    ratio = F.try_divide(F.lit(100.0) * _col(numerator).cast("double"),
                         _col(denominator).cast("double"))
    return round_half_up(ratio, places)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``n / d`` as a double; NULL when ``d`` is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def week_number(day: str | Column) -> Column:
    """Week of a day offset: ``(day + 6) div 7``, truncating toward zero.

    Days 1-7 are week 1, 8-14 week 2; days -12 to 0 are week 0 and -19 to -13 week -1.
    """
    shifted = (_col(day) + F.lit(6)).cast("long")
    # Integral division truncating toward zero, as SQL's DIV does.
    return (F.when(shifted >= 0, F.floor(shifted / F.lit(7)))
            .otherwise(-F.floor(-shifted / F.lit(7)))).cast("long")


def days_late(submitted: str | Column, due: str | Column) -> Column:
    """Submission day minus due day as a double; negative when early, NULL without a due day."""
    return _col(submitted).cast("double") - _col(due).cast("double")


def count_where(condition: Column) -> Column:
    """Number of rows where ``condition`` holds (NULL does not count), as a bigint."""
    return F.sum(F.when(condition, F.lit(1)).otherwise(F.lit(0))).cast("long")


# Numbers that one bit mask can tell apart: nine weeks of days.
MASK_BITS = 63


def bit_mask(number: str, start: int) -> Column:
    """Aggregate: a mask whose bit ``i`` says that ``start + i`` is among the values of ``number``;
    NULL if none of ``start`` to ``start + MASK_BITS - 1`` is."""
    place = (F.col(number) - start).cast("int")
    return F.bit_or(F.when(F.col(number).between(start, start + MASK_BITS - 1), F.call_function(
        "shiftleft", F.lit(1).cast("long"), place)))
