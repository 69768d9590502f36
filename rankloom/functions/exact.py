"""Exact score arithmetic in fixed point.

Fused scores are sums of many small terms. Summing doubles in shuffle order
can flip the order of two items whose exact sums tie, so every term is
turned into a whole number of units of 10^-9 (a LONG) before it is summed.
Long sums are exact, fast, and stay in generated code; scores become
doubles only after ranking.

Parameters such as ``3`` or ``0.00025`` are converted exactly and must have
at most nine decimal places. Terms near 1 that are doubles by nature (a power)
are rounded half away from zero to the nearest unit, so equal terms always
give equal sums. Terms that shrink as the data grows (a share of a run's size)
or that come from outside would lose their order in such units; they are
summed as decimals with 18 places.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = 9
UNIT = 10 ** DIGITS


def fixed(value) -> int:
    """A parameter in units of 10^-9; raises if it has more than nine decimal places."""
    scaled = Decimal(str(value)) * UNIT
    if scaled != scaled.to_integral_value():
        raise ValueError(f"{value!r} has more than {DIGITS} decimal places")
    return int(scaled)


def fixed_lit(value) -> Column:
    return F.lit(fixed(value)).cast("long")


def fixed_from_double(col: Column) -> Column:
    """A double term rounded to the nearest 10^-9 unit, as a LONG."""
    return F.round(col * F.lit(float(UNIT))).cast("long")


def decimal_from_double(col: Column) -> Column:
    """A double term with 18 decimal places; sums of such terms are exact."""
    return col.cast("decimal(38,18)")


def to_double(col: Column) -> Column:
    """A fixed-point LONG back to a double score."""
    return col.cast("double") / F.lit(float(UNIT))
