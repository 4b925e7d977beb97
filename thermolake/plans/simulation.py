"""Simulated traffic: generate readings from device settings, and compare
observed readings with the noiseless wave they should follow."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.operators.joins import salted_join
from thermolake.operators.simulate import expand_readings, noiseless, wave_step
from thermolake.tables import read_table

# Start of the simulated run: 2026-01-01 00:00:00 UTC.
DEFAULT_START = int(datetime(2026, 1, 1, tzinfo=timezone.utc).timestamp())


def simulated_vs_observed_of(devices: DataFrame, reading: DataFrame, start: int = DEFAULT_START,
                             steps: int = 200, every: int = 60) -> DataFrame:
    """Mean absolute deviation of each singly-listed device's readings from
    its noiseless wave."""
    once = devices.groupBy("guid").agg(
        F.count(F.lit(1)).alias("listed"),
        F.first("amplitude").alias("amplitude"),
        F.first("start_offset").alias("start_offset"),
    ).where(F.col("listed") == 1).drop("listed")
    j = salted_join(reading.select("guid", "ts", "temp"), once, "guid", spread_by="ts")
    i = wave_step(F.col("ts"), start, F.col("start_offset"), steps, every)
    dev = F.abs(F.col("temp").cast("double") - noiseless(i, F.col("amplitude"), steps))
    return j.groupBy("guid").agg(F.count(F.lit(1)).alias("readings"), F.avg(dev).alias("mad"))


def expand_readings_job(spark: SparkSession, folder: str, start: int = DEFAULT_START, steps: int = 200,
                        cycles: int = 2, every: int = 60, seed: int = 0) -> DataFrame:
    return expand_readings(read_table(spark, folder, "sim_device"), start, steps, cycles, every, seed)


def simulated_vs_observed(spark: SparkSession, folder: str, start: int = DEFAULT_START,
                          steps: int = 200, every: int = 60) -> DataFrame:
    return simulated_vs_observed_of(
        read_table(spark, folder, "sim_device"), read_table(spark, folder, "reading"), start, steps, every
    )


SIMULATED_VS_OBSERVED_SQL = """
WITH once AS (SELECT guid, any_value(amplitude) AS amplitude, any_value(start_offset) AS start_offset
              FROM sim_device GROUP BY guid HAVING count(*) = 1),
     j AS (SELECT r.guid, r.temp, o.amplitude,
                  ((floor((r.ts - 1767225600 - o.start_offset) / 60) % 200) + 200) % 200 AS i
           FROM reading r JOIN once o ON r.guid = o.guid)
SELECT guid, count(*) AS readings,
       avg(abs(CAST(temp AS DOUBLE) - ((sin(0.1 * i) + 1) * amplitude + 60))) AS mad
FROM j GROUP BY guid
"""
