"""Multiset comparison of two tables with the same columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def differing_rows(left: DataFrame, right: DataFrame) -> int:
    """Rows in either table without a matching copy in the other (as
    multisets; nulls compare equal)."""
    cols = left.columns
    r = right.select(*cols)
    return left.exceptAll(r).count() + r.exceptAll(left).count()
