"""Analyses of the reading table: latency, replays, outliers, gaps and
activity per device.

Per-device statistics are computed with map-side partial aggregation and then
joined back where row-level output is needed, rather than with windows
partitioned by device, so a device that sends a large share of all rows does
not land in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermolake.functions import epoch_day, epoch_hour, epoch_seconds, epoch_to_timestamp
from thermolake.functions.time import boundary_diff
from thermolake.operators.joins import salted_join
from thermolake.operators.sequence import ordered_with_previous
from thermolake.tables import read_table

TEMP_LIMIT = "999.99"


def latency(reading: DataFrame) -> "F.Column":
    """Whole seconds from measurement to load; null without a load time."""
    return epoch_seconds("created") - F.col("ts")


def epoch_to_timestamp_of(reading: DataFrame) -> DataFrame:
    return reading.select("id", epoch_to_timestamp("ts").alias("recorded"))


def boundary_datediff_of(reading: DataFrame) -> DataFrame:
    """Minute and second boundaries crossed from measurement to load."""
    loaded = epoch_seconds("created")
    return reading.select(
        "id",
        boundary_diff("minute", F.col("ts"), loaded).alias("minutes"),
        boundary_diff("seconds", F.col("ts"), loaded).alias("seconds"),
    )


def temperature_outliers_of(reading: DataFrame, z: float = 3.0) -> DataFrame:
    """Readings more than ``z`` population standard deviations from their
    own guid's mean."""
    stats = reading.groupBy("guid").agg(
        F.avg(F.col("temp").cast("double")).alias("device_mean"),
        F.stddev_pop(F.col("temp").cast("double")).alias("device_stddev"),
    ).where(F.col("device_stddev") > 0)
    joined = salted_join(reading, stats, "guid", spread_by="id")
    score = (F.col("temp").cast("double") - F.col("device_mean")) / F.col("device_stddev")
    return joined.select(
        "id", "guid", "ts", "temp", "device_mean", "device_stddev", score.alias("score")
    ).where(F.abs(F.col("score")) > F.lit(z))


def replayed_readings_of(reading: DataFrame) -> DataFrame:
    """(guid, ts, temp) loaded under more than one id. Few readings are, so they
    are dealt out before they are grouped: grouping the rows of a part of the table
    first would hold nearly all of them in memory and save nothing."""
    return (
        reading.repartition("guid", "ts", "temp").groupBy("guid", "ts", "temp")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.min("created").alias("first_loaded"),
            F.max("created").alias("last_loaded"),
        )
        .where(F.col("copies") > 1)
    )


def late_loads_by_device_of(reading: DataFrame, late_seconds: int = 3600) -> DataFrame:
    lat = latency(reading)
    return reading.groupBy("guid").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(lat > F.lit(late_seconds)).alias("late"),
        F.count_if(lat < F.lit(0)).alias("ahead"),
        F.max(lat).alias("max_latency"),
    )


def out_of_range_readings_of(reading: DataFrame) -> DataFrame:
    """Guids with readings at the column limit or below zero."""
    at_limit = F.abs(F.col("temp")) == F.lit(TEMP_LIMIT).cast("decimal(5,2)")
    g = reading.groupBy("guid").agg(
        F.count_if(at_limit).alias("at_limit"),
        F.count_if(F.col("temp") < 0).alias("negative"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
    )
    return g.where((F.col("at_limit") > 0) | (F.col("negative") > 0))


def device_activity_summary_of(reading: DataFrame, device: DataFrame) -> DataFrame:
    """First and last measurement and count per reading guid, and whether a
    registered device (exact guid) exists and is active."""
    seen = reading.groupBy("guid").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    registered = device.groupBy("guid").agg(
        F.max(F.col("active").eqNullSafe(True)).alias("any_true"),
        F.max(F.col("active").eqNullSafe(False)).alias("any_false"),
    )
    j = seen.join(registered, "guid", "left")
    return j.select(
        "guid",
        "readings",
        "first_ts",
        "last_ts",
        F.col("any_true").isNotNull().alias("registered"),
        F.when(F.col("any_true"), F.lit(True)).when(F.col("any_false"), F.lit(False)).alias("active"),
    )


def reading_gaps_of(reading: DataFrame, gap_seconds: int = 600, bucket_seconds: int = 3600) -> DataFrame:
    """Silences longer than ``gap_seconds`` between consecutive distinct
    measurement times of each guid.

    The per-guid ordering is split by hour (see ``ordered_with_previous``),
    so a busy device's timeline is spread over many tasks.
    """
    times = reading.select("guid", "ts").distinct()
    seq = ordered_with_previous(
        times, ["guid"], ["ts"], F.floor(F.col("ts") / F.lit(bucket_seconds)), ["ts"]
    )
    gap = F.col("ts") - F.col("prev_ts")
    return seq.where(gap > F.lit(gap_seconds)).select(
        "guid", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"), gap.alias("seconds")
    )


def top_devices_by_readings_of(reading: DataFrame, k: int = 10) -> DataFrame:
    """The k guids with most rows, ties by guid; a distributed top-k."""
    counts = reading.groupBy("guid").agg(F.count(F.lit(1)).alias("readings"))
    top = counts.orderBy(F.desc("readings"), "guid").limit(k)
    # At most k rows remain, so a global window here is cheap.
    rank = F.row_number().over(Window.orderBy(F.desc("readings"), "guid"))
    return top.select(rank.alias("rank"), "guid", "readings")


def approx_distinct_devices_hourly_of(reading: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate (HyperLogLog++) of distinct guids per UTC hour."""
    return reading.groupBy(epoch_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("guid", rsd).alias("devices"),
    )


def latency_percentiles_daily_of(reading: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 95th and 99th percentile load latency per UTC day of
    measurement; rank error at most 1/accuracy of the day's rows."""
    lat = reading.where(F.col("created").isNotNull()).select(
        epoch_day("ts").alias("day"), latency(reading).alias("latency")
    )
    p = F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy)
    g = lat.groupBy("day").agg(F.count(F.lit(1)).alias("readings"), p.alias("p"))
    return g.select(
        "day", "readings",
        F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"), F.col("p")[2].alias("p99"),
    )


# --------------------------------------------------------------------------
# Jobs


def _reading(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reading")


def epoch_to_timestamp_job(spark: SparkSession, folder: str) -> DataFrame:
    return epoch_to_timestamp_of(_reading(spark, folder))


def boundary_datediff(spark: SparkSession, folder: str) -> DataFrame:
    return boundary_datediff_of(_reading(spark, folder))


def temperature_outliers(spark: SparkSession, folder: str, z: float = 3.0) -> DataFrame:
    return temperature_outliers_of(_reading(spark, folder), z)


def replayed_readings(spark: SparkSession, folder: str) -> DataFrame:
    return replayed_readings_of(_reading(spark, folder))


def late_loads_by_device(spark: SparkSession, folder: str, late_seconds: int = 3600) -> DataFrame:
    return late_loads_by_device_of(_reading(spark, folder), late_seconds)


def out_of_range_readings(spark: SparkSession, folder: str) -> DataFrame:
    return out_of_range_readings_of(_reading(spark, folder))


def device_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return device_activity_summary_of(_reading(spark, folder), read_table(spark, folder, "sensor_device"))


def reading_gaps(spark: SparkSession, folder: str, gap_seconds: int = 600) -> DataFrame:
    return reading_gaps_of(_reading(spark, folder), gap_seconds)


def top_devices_by_readings(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return top_devices_by_readings_of(_reading(spark, folder), k)


def approx_distinct_devices_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_devices_hourly_of(_reading(spark, folder))


def latency_percentiles_daily(spark: SparkSession, folder: str) -> DataFrame:
    return latency_percentiles_daily_of(_reading(spark, folder))


# Reference SQL (DuckDB dialect).

EPOCH_TO_TIMESTAMP_SQL = "SELECT id, make_timestamp(ts * 1000000) AS recorded FROM reading"

BOUNDARY_DATEDIFF_SQL = """
SELECT id,
       CAST(floor(floor(epoch(created)) / 60) - floor(ts / 60) AS BIGINT) AS minutes,
       CAST(floor(epoch(created)) AS BIGINT) - ts AS seconds
FROM reading
"""

TEMPERATURE_OUTLIERS_SQL = """
WITH s AS (SELECT guid, avg(CAST(temp AS DOUBLE)) AS m, stddev_pop(CAST(temp AS DOUBLE)) AS sd
           FROM reading GROUP BY guid HAVING stddev_pop(CAST(temp AS DOUBLE)) > 0)
SELECT r.id, r.guid, r.ts, r.temp, s.m AS device_mean, s.sd AS device_stddev,
       (CAST(r.temp AS DOUBLE) - s.m) / s.sd AS score
FROM reading r JOIN s USING (guid)
WHERE abs((CAST(r.temp AS DOUBLE) - s.m) / s.sd) > 3
"""

REPLAYED_READINGS_SQL = """
SELECT guid, ts, temp, count(*) AS copies, min(id) AS first_id, max(id) AS last_id,
       min(created) AS first_loaded, max(created) AS last_loaded
FROM reading GROUP BY guid, ts, temp HAVING count(*) > 1
"""

LATE_LOADS_BY_DEVICE_SQL = """
SELECT guid, count(*) AS readings,
       count(*) FILTER (WHERE floor(epoch(created)) - ts > 3600) AS late,
       count(*) FILTER (WHERE floor(epoch(created)) - ts < 0) AS ahead,
       max(CAST(floor(epoch(created)) AS BIGINT) - ts) AS max_latency
FROM reading GROUP BY guid
"""

OUT_OF_RANGE_READINGS_SQL = """
SELECT guid, count(*) FILTER (WHERE abs(temp) = 999.99) AS at_limit,
       count(*) FILTER (WHERE temp < 0) AS negative, min(temp) AS min_temp, max(temp) AS max_temp
FROM reading GROUP BY guid
HAVING count(*) FILTER (WHERE abs(temp) = 999.99) > 0 OR count(*) FILTER (WHERE temp < 0) > 0
"""

DEVICE_ACTIVITY_SUMMARY_SQL = """
WITH d AS (SELECT guid, bool_or(active IS TRUE) AS any_true, bool_or(active IS FALSE) AS any_false
           FROM sensor_device GROUP BY guid)
SELECT r.guid, count(*) AS readings, min(r.ts) AS first_ts, max(r.ts) AS last_ts,
       any_value(d.guid) IS NOT NULL AS registered,
       CASE WHEN any_value(d.any_true) THEN TRUE WHEN any_value(d.any_false) THEN FALSE END AS active
FROM reading r LEFT JOIN d ON r.guid = d.guid
GROUP BY r.guid
"""

READING_GAPS_SQL = """
WITH t AS (SELECT DISTINCT guid, ts FROM reading),
     p AS (SELECT guid, lag(ts) OVER (PARTITION BY guid ORDER BY ts) AS gap_start, ts AS gap_end FROM t)
SELECT guid, gap_start, gap_end, gap_end - gap_start AS seconds FROM p WHERE gap_end - gap_start > 600
"""

TOP_DEVICES_BY_READINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, guid) AS INTEGER) AS rank, guid, count(*) AS readings
FROM reading GROUP BY guid ORDER BY readings DESC, guid LIMIT 10
"""
