"""Column defaults applied when a load leaves columns out."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolake.functions.time import ntz_literal
from thermolake.tables import TableSpec


def apply_defaults(df: DataFrame, spec: TableSpec, now: datetime) -> DataFrame:
    """Add each column of ``spec`` that ``df`` lacks and that has a default:
    the load time for ``localtimestamp()`` defaults, the literal otherwise.

    A column that is present keeps its values, nulls included: a default never
    replaces an explicit null. Columns come out in table order.
    """
    present = set(df.columns)
    out = df
    for col in spec.columns:
        if col.name in present or col.default is None:
            continue
        if col.default == "localtimestamp()":
            value = ntz_literal(now)
        else:
            value = F.expr(col.default).cast(col.type)
        out = out.withColumn(col.name, value)
    ordered = [c.name for c in spec.columns if c.name in out.columns]
    extra = [c for c in out.columns if c not in ordered]
    return out.select(*ordered, *extra)
