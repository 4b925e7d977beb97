"""The sensor reports over installed, active devices, and the latency report.

The grouped reports aggregate readings per guid before the star join (see
``per_guid_totals``); only the row-level reports join raw readings, which pass
by a hash table of the installed sensors.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.functions import epoch_day, epoch_hour, epoch_seconds, epoch_to_timestamp, truncated_mean
from thermolake.functions.time import recent_cutoff
from thermolake.operators.star import Star, installed_sensors, join_readings, load_star, per_guid_totals
from thermolake.plans.common import default_as_of
from thermolake.tables import read_table

GROUP_KEYS = ["guid", "lat", "long", "location"]


# --------------------------------------------------------------------------
# Building blocks


def recent(reading: DataFrame, as_of: datetime, minutes: int = 30) -> DataFrame:
    """Readings whose minute lies within ``minutes`` minute boundaries of the
    minute of ``as_of``; later readings are kept too.

    Written as a comparison on raw ``ts`` so the Parquet scan pushes it down
    and skips row groups of older data.
    """
    return reading.where(F.col("ts") >= F.lit(recent_cutoff(as_of, minutes)))


def installed_readings_rows(star: Star, reading: DataFrame, with_maker: bool = False) -> DataFrame:
    """Every reading of an installed active sensor, one row per match."""
    sensors = installed_sensors(star, with_maker=with_maker)
    r = reading.select(F.col("id").alias("reading_id"), "guid", "ts", "temp", "created")
    return join_readings(r, sensors)


def grouped_totals(star: Star, reading: DataFrame, keys: list[str], with_maker: bool = False,
                   time_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per-guid totals joined onto installed sensors and added up by ``keys``."""
    return totals_by(star, per_guid_totals(reading, *time_keys), keys, with_maker)


def totals_by(star: Star, totals: DataFrame, keys: list[str], with_maker: bool = False) -> DataFrame:
    """Per-guid partial totals (guid, cents_sum, n, min_temp, max_temp, ...)
    joined onto installed sensors and added up by ``keys``."""
    joined = join_readings(totals, installed_sensors(star, with_maker=with_maker))
    return joined.groupBy(*keys).agg(
        F.sum("cents_sum").alias("cents_sum"),
        F.sum("n").alias("msg_count"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
        F.count_distinct("guid").alias("devices"),
    )


# --------------------------------------------------------------------------
# The five reports


def sensor_msg_detail_of(star: Star, reading: DataFrame) -> DataFrame:
    """Each reading of an installed active sensor with device, site, install
    time and load time, ordered by bridge row (then time, for an even sort)."""
    rows = installed_readings_rows(star, reading, with_maker=True)
    return rows.orderBy("link_id", "ts", "reading_id").select(
        epoch_to_timestamp("ts").alias("recorded"),
        "temp",
        "guid",
        "sku",
        "mac",
        "lat",
        "long",
        "location",
        epoch_to_timestamp("installed_at").alias("installed"),
        F.col("created").alias("loaded"),
    )


def sensor_msg_count_of(star: Star, reading: DataFrame) -> DataFrame:
    """Readings per installed active sensor and site."""
    g = grouped_totals(star, reading, GROUP_KEYS)
    return g.orderBy("msg_count", "guid").select(
        F.col("msg_count").cast("bigint").alias("msg_count"), *GROUP_KEYS
    )


def sensor_avg_temp_of(star: Star, reading: DataFrame) -> DataFrame:
    """All-time truncated mean and count per installed active sensor and site."""
    return sensor_avg_temp_of_totals(star, per_guid_totals(reading))


def sensor_avg_temp_of_totals(star: Star, totals: DataFrame) -> DataFrame:
    """The all-time report from per-guid partial totals."""
    g = totals_by(star, totals, GROUP_KEYS).select(
        truncated_mean("cents_sum", "msg_count").alias("avg_temp"),
        F.col("msg_count").cast("bigint").alias("msg_count"),
        *GROUP_KEYS,
    )
    return g.orderBy("avg_temp", "guid")


def sensor_avg_temp_current_of(star: Star, reading: DataFrame, as_of: datetime,
                               minutes: int = 30) -> DataFrame:
    """The all-time report restricted to readings of the recent window."""
    return sensor_avg_temp_of(star, recent(reading, as_of, minutes))


def message_latency_of(reading: DataFrame) -> DataFrame:
    """Seconds from measurement to load of every reading, ascending, nulls last."""
    lat = reading.select(
        epoch_to_timestamp("ts").alias("recorded_time"),
        F.col("created").alias("loaded_time"),
        (epoch_seconds("created") - F.col("ts")).alias("diff_seconds"),
    )
    return lat.orderBy(
        F.asc_nulls_last("diff_seconds"), "recorded_time", F.asc_nulls_last("loaded_time")
    )


# --------------------------------------------------------------------------
# Reports built on the same star


def installed_sensor_star_of(star: Star) -> DataFrame:
    """The installed-sensor dimension with site, maker and install time."""
    return installed_sensors(star, with_maker=True).select(
        "link_id", "message_guid", "guid", "sku", "mac", "lat", "long", "location",
        "maker_name", epoch_to_timestamp("installed_at").alias("installed"),
    )


def installed_readings_of(star: Star, reading: DataFrame) -> DataFrame:
    """Readings of installed active sensors with device and site (no maker)."""
    return installed_readings_rows(star, reading).select(
        "reading_id", "guid", "ts", "temp", "lat", "long", "location"
    )


def recent_readings_of(reading: DataFrame, as_of: datetime, minutes: int = 30) -> DataFrame:
    return recent(reading, as_of, minutes).select("id", "guid", "ts", "temp", "created")


def sensor_avg_by_site_of(star: Star, reading: DataFrame) -> DataFrame:
    """Pooled mean and counts per site over installed active sensors."""
    g = grouped_totals(star, reading, ["site_id", "location"])
    return g.select(
        "site_id", "location", F.col("devices").cast("bigint").alias("devices"),
        F.col("msg_count").cast("bigint").alias("msg_count"),
        truncated_mean("cents_sum", "msg_count").alias("avg_temp"),
    ).orderBy("site_id", "location")


def sensor_avg_by_maker_sku_of(star: Star, reading: DataFrame) -> DataFrame:
    """Mean and counts per maker and SKU as written."""
    g = grouped_totals(star, reading, ["maker_name", "sku"], with_maker=True)
    return g.select(
        "maker_name", "sku", F.col("devices").cast("bigint").alias("devices"),
        F.col("msg_count").cast("bigint").alias("msg_count"),
        truncated_mean("cents_sum", "msg_count").alias("avg_temp"),
    ).orderBy("maker_name", "sku")


def site_daily_temperature_of(star: Star, reading: DataFrame) -> DataFrame:
    """Daily mean, minimum and maximum per site; day is the UTC date of ts."""
    daily = reading.withColumn("day", epoch_day("ts"))
    g = grouped_totals(star, daily, ["site_id", "day", "location"], time_keys=("day",))
    return g.select(
        "site_id", "day", "location", F.col("msg_count").cast("bigint").alias("readings"),
        "min_temp", "max_temp", truncated_mean("cents_sum", "msg_count").alias("avg_temp"),
    ).orderBy("site_id", "day")


def sensor_hourly_trend_of(star: Star, reading: DataFrame) -> DataFrame:
    """Per installed active sensor, site and UTC hour of measurement: reading
    count, truncated mean, minimum and maximum temperature; the time series
    behind the all-time report. Readings are reduced per (guid, hour) before
    the star join, as in the other grouped reports."""
    hourly = reading.withColumn("hour", epoch_hour("ts"))
    g = grouped_totals(star, hourly, [*GROUP_KEYS, "hour"], time_keys=("hour",))
    return g.select(
        *GROUP_KEYS, "hour", F.col("msg_count").cast("bigint").alias("msg_count"),
        truncated_mean("cents_sum", "msg_count").alias("avg_temp"), "min_temp", "max_temp",
    )


# --------------------------------------------------------------------------
# Jobs over a folder of stored tables


def _inputs(spark: SparkSession, folder: str) -> tuple[Star, DataFrame]:
    return load_star(spark, folder), read_table(spark, folder, "reading")


def sensor_msg_detail(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_msg_detail_of(*_inputs(spark, folder))


def sensor_msg_count(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_msg_count_of(*_inputs(spark, folder))


def sensor_avg_temp(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_avg_temp_of(*_inputs(spark, folder))


def sensor_avg_temp_current(spark: SparkSession, folder: str, as_of: datetime | None = None,
                            minutes: int = 30) -> DataFrame:
    star, reading = _inputs(spark, folder)
    as_of = as_of or default_as_of(reading)
    return sensor_avg_temp_current_of(star, reading, as_of, minutes)


def message_latency(spark: SparkSession, folder: str) -> DataFrame:
    return message_latency_of(read_table(spark, folder, "reading"))


def installed_sensor_star(spark: SparkSession, folder: str) -> DataFrame:
    return installed_sensor_star_of(load_star(spark, folder))


def installed_readings(spark: SparkSession, folder: str) -> DataFrame:
    return installed_readings_of(*_inputs(spark, folder))


def recent_readings(spark: SparkSession, folder: str, as_of: datetime | None = None,
                    minutes: int = 30) -> DataFrame:
    reading = read_table(spark, folder, "reading")
    return recent_readings_of(reading, as_of or default_as_of(reading), minutes)


def sensor_avg_by_site(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_avg_by_site_of(*_inputs(spark, folder))


def sensor_avg_by_maker_sku(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_avg_by_maker_sku_of(*_inputs(spark, folder))


def site_daily_temperature(spark: SparkSession, folder: str) -> DataFrame:
    return site_daily_temperature_of(*_inputs(spark, folder))


def sensor_hourly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_hourly_trend_of(*_inputs(spark, folder))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what each report returns, over the
# stored tables registered as views under their own names.

_INSTALLED_JOIN = """
FROM sensor_link l
JOIN sensor_device d ON l.sensor_id = d.id
JOIN service_event e ON l.history_id = e.id
JOIN sensor_site s ON l.location_id = s.id
JOIN reading r ON r.guid = l.message_guid
WHERE d.active AND e.action = 'INSTALLED'
"""

_TRUNC_AVG = "CAST(CAST(sum(CAST(r.temp * 100 AS BIGINT)) // count(*) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(5,2))"

SENSOR_AVG_TEMP_SQL = f"""
SELECT {_TRUNC_AVG} AS avg_temp, count(*) AS msg_count, d.guid, s.lat, s.long, s.description AS location
{_INSTALLED_JOIN}
GROUP BY d.guid, s.lat, s.long, s.description
ORDER BY avg_temp, d.guid
"""

SENSOR_MSG_COUNT_SQL = f"""
SELECT count(*) AS msg_count, d.guid, s.lat, s.long, s.description AS location
{_INSTALLED_JOIN}
GROUP BY d.guid, s.lat, s.long, s.description
ORDER BY msg_count, d.guid
"""

SENSOR_AVG_TEMP_CURRENT_SQL = f"""
SELECT {_TRUNC_AVG} AS avg_temp, count(*) AS msg_count, d.guid, s.lat, s.long, s.description AS location
{_INSTALLED_JOIN}
  AND floor(epoch((SELECT make_timestamp(max(ts) * 1000000) FROM reading WHERE ts <= floor(epoch(created)))) / 60) - floor(r.ts / 60) <= 30
GROUP BY d.guid, s.lat, s.long, s.description
ORDER BY avg_temp, d.guid
"""

SENSOR_MSG_DETAIL_SQL = """
SELECT make_timestamp(r.ts * 1000000) AS recorded, r.temp, d.guid, d.sku, d.mac, s.lat, s.long,
       s.description AS location, make_timestamp(e.serviced * 1000000) AS installed, r.created AS loaded
FROM sensor_link l
JOIN sensor_device d ON l.sensor_id = d.id
JOIN service_event e ON l.history_id = e.id
JOIN sensor_site s ON l.location_id = s.id
JOIN maker m ON l.manufacturer_id = m.id
JOIN reading r ON r.guid = l.message_guid
WHERE d.active AND e.action = 'INSTALLED'
ORDER BY l.id
"""

MESSAGE_LATENCY_SQL = """
SELECT make_timestamp(ts * 1000000) AS recorded_time, created AS loaded_time,
       CAST(floor(epoch(created)) AS BIGINT) - ts AS diff_seconds
FROM reading
ORDER BY diff_seconds NULLS LAST
"""

INSTALLED_SENSOR_STAR_SQL = """
SELECT l.id AS link_id, l.message_guid, d.guid, d.sku, d.mac, s.lat, s.long, s.description AS location,
       m.name AS maker_name, make_timestamp(e.serviced * 1000000) AS installed
FROM sensor_link l
JOIN sensor_device d ON l.sensor_id = d.id
JOIN service_event e ON l.history_id = e.id
JOIN sensor_site s ON l.location_id = s.id
JOIN maker m ON l.manufacturer_id = m.id
WHERE d.active AND e.action = 'INSTALLED'
"""

INSTALLED_READINGS_SQL = f"""
SELECT r.id AS reading_id, d.guid, r.ts, r.temp, s.lat, s.long, s.description AS location
{_INSTALLED_JOIN}
"""

RECENT_READINGS_SQL = """
SELECT id, guid, ts, temp, created FROM reading
WHERE floor(epoch((SELECT make_timestamp(max(ts) * 1000000) FROM reading WHERE ts <= floor(epoch(created)))) / 60) - floor(ts / 60) <= 30
"""

SENSOR_AVG_BY_SITE_SQL = f"""
SELECT s.id AS site_id, s.description AS location, count(DISTINCT d.guid) AS devices,
       count(*) AS msg_count, {_TRUNC_AVG} AS avg_temp
{_INSTALLED_JOIN}
GROUP BY s.id, s.description
"""

SENSOR_AVG_BY_MAKER_SKU_SQL = f"""
SELECT m.name AS maker_name, d.sku, count(DISTINCT d.guid) AS devices,
       count(*) AS msg_count, {_TRUNC_AVG} AS avg_temp
{_INSTALLED_JOIN.replace("JOIN reading r", "JOIN maker m ON l.manufacturer_id = m.id JOIN reading r")}
GROUP BY m.name, d.sku
"""

SITE_DAILY_TEMPERATURE_SQL = f"""
SELECT s.id AS site_id, CAST(make_timestamp(r.ts * 1000000) AS DATE) AS day, s.description AS location,
       count(*) AS readings, min(r.temp) AS min_temp, max(r.temp) AS max_temp, {_TRUNC_AVG} AS avg_temp
{_INSTALLED_JOIN}
GROUP BY s.id, day, s.description
"""

SENSOR_HOURLY_TREND_SQL = f"""
SELECT d.guid, s.lat, s.long, s.description AS location,
       make_timestamp(CAST(floor(r.ts / 3600) AS BIGINT) * 3600 * 1000000) AS hour,
       count(*) AS msg_count, {_TRUNC_AVG} AS avg_temp, min(r.temp) AS min_temp, max(r.temp) AS max_temp
{_INSTALLED_JOIN}
GROUP BY d.guid, s.lat, s.long, s.description, floor(r.ts / 3600)
"""
