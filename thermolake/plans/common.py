"""Parameters shared by the jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolake.functions import epoch_seconds, epoch_to_timestamp


def default_as_of(reading: DataFrame) -> datetime:
    """The instant a stored reading table reflects, used as "now" by the
    window reports so they are repeatable: the newest measurement whose device
    clock was not ahead of its load time. Readings stamped after their own load
    come from fast clocks and would push "now" into the future. Falls back to
    the newest measurement when no row has a load time."""
    sane = F.when(F.col("ts") <= epoch_seconds("created"), F.col("ts"))
    row = reading.agg(F.max(sane).alias("sane"), F.max("ts").alias("any")).first()
    seconds = row["sane"] if row["sane"] is not None else row["any"]
    if seconds is None:
        raise ValueError("the reading table is empty; pass as_of explicitly")
    return reading.sparkSession.range(1).select(
        epoch_to_timestamp(F.lit(seconds)).alias("t")
    ).first()["t"]


def latest_time(df: DataFrame, column: str) -> datetime | None:
    """Latest value of a timestamp column (one scalar aggregate)."""
    return df.agg(F.max(column).alias("m")).first()["m"]
