"""The sensor simulator as a table job.

Each configured device sends ``steps * cycles`` readings ``every`` seconds
apart from ``start + start_offset``. A reading's value follows a sine wave,
``(sin(0.1 * (i mod steps)) + 1) * amplitude + 60``, plus noise uniform in
[-5, 5]. The noise is a hash of (seed, guid, i), so the same inputs give the
same table however Spark partitions the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOISE = 5.0
BASE_TEMP = 60.0
PHASE_STEP = 0.1


def noiseless(i: Column, amplitude: Column, steps: int) -> Column:
    """The wave value of step ``i`` for a device of ``amplitude``."""
    return (F.sin(F.lit(PHASE_STEP) * F.pmod(i, F.lit(steps))) + F.lit(1.0)) * amplitude + F.lit(BASE_TEMP)


def hashed_noise(seed: int, guid: Column, i: Column) -> Column:
    """Uniform noise in [-NOISE, NOISE] from the first 8 hex digits of md5."""
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), guid, i.cast("string")))
    unit = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(0xFFFFFFFF))
    return unit * F.lit(2 * NOISE) - F.lit(NOISE)


def expand_readings(devices: DataFrame, start: int, steps: int = 200, cycles: int = 2,
                    every: int = 60, seed: int = 0) -> DataFrame:
    """One row per device row and step: guid, i, ts, temp."""
    steps_total = steps * cycles
    i = F.col("i")
    expanded = devices.select(
        "guid", "amplitude", "start_offset",
        F.explode(F.sequence(F.lit(0), F.lit(steps_total - 1))).alias("i"),
    )
    temp = F.round(noiseless(i, F.col("amplitude"), steps) + hashed_noise(seed, F.col("guid"), i), 2)
    return expanded.select(
        "guid",
        i.cast("int").alias("i"),
        (F.lit(start) + F.col("start_offset") + i * F.lit(every)).cast("bigint").alias("ts"),
        temp.cast("decimal(5,2)").alias("temp"),
    )


def wave_step(ts: Column, start: int, start_offset: Column, steps: int, every: int) -> Column:
    """The step index 0..steps-1 a measurement time falls on."""
    return F.pmod(F.floor((ts - F.lit(start) - start_offset) / F.lit(every)), F.lit(steps))
