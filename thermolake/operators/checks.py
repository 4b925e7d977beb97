"""Constraint checks that a Parquet table does not enforce by itself:
required columns and UTF-8 byte limits of bounded text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolake.tables import TableSpec

MISSING = "Missing data for not-null field"
TOO_LONG = "String length exceeds DDL length"


def row_problems(spec: TableSpec, skip: tuple[str, ...] = ()) -> Column:
    """Array of (column_name, raw_value, reason) for every failing column."""
    checks = []
    for c in spec.columns:
        if c.name in skip:
            continue
        col = F.col(c.name)
        raw = col.cast("string")
        if c.required:
            checks.append(F.when(col.isNull(), F.struct(F.lit(c.name).alias("column_name"), raw.alias("raw_value"),
                                                        F.lit(MISSING).alias("reason"))))
        if c.max_bytes is not None:
            checks.append(F.when(F.octet_length(col) > F.lit(c.max_bytes),
                                 F.struct(F.lit(c.name).alias("column_name"), raw.alias("raw_value"),
                                          F.lit(TOO_LONG).alias("reason"))))
    if not checks:
        return F.array().cast("array<struct<column_name:string,raw_value:string,reason:string>>")
    return F.array_compact(F.array(*checks))


def with_problems(df: DataFrame, spec: TableSpec, skip: tuple[str, ...] = ()) -> DataFrame:
    return df.withColumn("_problems", row_problems(spec, skip))
