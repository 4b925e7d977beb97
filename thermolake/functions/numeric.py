"""Exact arithmetic on the NUMERIC(5,2) temperature column."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(temp: Column | str) -> Column:
    """A decimal(5,2) temperature as whole hundredths in a bigint.

    Sums of cents stay exact in 64 bits far past any table size, and long
    arithmetic is cheaper than wide decimals.
    """
    return (_col(temp) * F.lit(100)).cast("bigint")


def truncated_mean(cents_sum: Column | str, count: Column | str) -> Column:
    """Mean of hundredths, truncated toward zero, as decimal(5,2).

    1.00, 1.01, 1.01 give 1.00; their negatives give -1.00. Null when the
    count is zero.
    """
    n = _col(count).cast("bigint")
    # Spark's ``div`` is the integral quotient, truncated toward zero.
    quotient = F.call_function("div", _col(cents_sum).cast("bigint"), n)
    whole = F.when(n > 0, quotient).cast("decimal(20,0)")
    return (whole * F.lit(Decimal("0.01"))).cast("decimal(5,2)")
