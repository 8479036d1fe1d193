"""Money arithmetic that stays exact in decimal.

Spark's ``round`` on a decimal rounds half away from zero, which is what every
report here asks for.  Ratios are divided in decimal with enough scale that the
final rounding to cents can never be disturbed by an earlier rounding step:
for a sum of cents ``k`` over a count ``n`` the quotient is at least
``1 / (200 n)`` away from any half-cent boundary, far more than the 21 digits
of scale kept below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewise.sources.schemas import TOTAL


def money(col: Column | str) -> Column:
    """Cast to the report money type ``DECIMAL(18,2)``."""
    return F.col(col).cast(TOTAL) if isinstance(col, str) else col.cast(TOTAL)


def zero() -> Column:
    return F.lit(0).cast(TOTAL)


def sum_money(col: Column | str) -> Column:
    """Sum of a money column as ``DECIMAL(18,2)`` (null when there are no values)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(TOTAL)


def average(total: Column, count: Column, places: int = 2) -> Column:
    """``total / count`` rounded half away from zero; null when ``count`` is 0."""
    quotient = total.cast("decimal(18,2)") / count.cast("decimal(18,0)")
    return F.when(count > 0, F.round(quotient, places)).cast(TOTAL)


def percent(part: Column, whole: Column, places: int = 2) -> Column:
    """``part / whole x 100`` rounded half away from zero; null unless ``whole`` is non-zero."""
    quotient = (part.cast("decimal(18,2)") * 100) / whole.cast("decimal(18,2)")
    return F.when(whole != 0, F.round(quotient, places)).cast("decimal(10,2)")


def round_cents(col: Column) -> Column:
    return F.round(col, 2).cast(TOTAL)
