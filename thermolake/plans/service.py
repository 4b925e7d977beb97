"""Data-quality checks on the device register and the service history, and
coverage of sites by installed devices."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.functions.text import norm_upper, strip_blanks
from thermolake.functions.time import as_epoch_seconds
from thermolake.operators.sequence import ordered_with_previous
from thermolake.operators.star import INSTALLED, Star, events_with_action, installed_sensors, load_star
from thermolake.plans.common import default_as_of
from thermolake.tables import read_table

SECONDS_PER_DAY = 86400
# Service history is ranked within 30-day slices per device, then stitched.
TIMELINE_BUCKET_SECONDS = 30 * SECONDS_PER_DAY


def _ids(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.col("id").alias(name)).distinct().withColumn(f"has_{name}", F.lit(True))


def orphan_links_of(star: Star) -> DataFrame:
    """Bridge rows pointing at a device, site, event or maker that does not
    exist; each id table is de-duplicated first so a repeated id cannot fan
    the bridge out."""
    link = star.link
    j = (
        link.join(_ids(star.device, "d"), link.sensor_id == F.col("d"), "left")
        .join(_ids(star.site, "s"), link.location_id == F.col("s"), "left")
        .join(_ids(star.event, "e"), link.history_id == F.col("e"), "left")
        .join(_ids(star.maker, "m"), link.manufacturer_id == F.col("m"), "left")
    )
    out = j.select(
        F.col("id").alias("link_id"),
        F.col("has_d").isNull().alias("no_device"),
        F.col("has_s").isNull().alias("no_site"),
        F.col("has_e").isNull().alias("no_event"),
        F.col("has_m").isNull().alias("no_maker"),
    )
    return out.where(F.col("no_device") | F.col("no_site") | F.col("no_event") | F.col("no_maker"))


def _link_events(star: Star, action: str | None = None) -> DataFrame:
    events = star.event if action is None else events_with_action(star.event, action)
    e = events.select(F.col("id").alias("event_id"), "serviced", "action")
    l = star.link.select(F.col("id").alias("link_id"), "sensor_id", "location_id", "history_id")
    return l.join(e, F.col("history_id") == F.col("event_id"))


def multi_install_devices_of(star: Star) -> DataFrame:
    """Devices with two or more install rows, counted per joined row."""
    g = _link_events(star, INSTALLED).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("installs"),
        F.count_distinct("location_id").alias("sites"),
        F.min("serviced").alias("first_installed"),
        F.max("serviced").alias("last_installed"),
    )
    return g.where(F.col("installs") >= 2)


def device_service_timeline_of(star: Star) -> DataFrame:
    """Each device's service events in time order, with the previous action
    and the days since it."""
    j = _link_events(star)
    seq = ordered_with_previous(
        j,
        ["sensor_id"],
        ["serviced", "event_id", "link_id"],
        F.floor(F.col("serviced") / F.lit(TIMELINE_BUCKET_SECONDS)),
        ["action", "serviced"],
    )
    return seq.select(
        "sensor_id",
        "event_id",
        "serviced",
        "action",
        "seq",
        "prev_action",
        ((F.col("serviced") - F.col("prev_serviced")).cast("double") / F.lit(float(SECONDS_PER_DAY))).alias(
            "gap_days"
        ),
    )


def technician_workload_of(star: Star) -> DataFrame:
    """Events and distinct devices served per technician and normalised action."""
    events = star.event.select("id", "technician_id", norm_upper("action").alias("action"))
    counts = events.groupBy("technician_id", "action").agg(F.count(F.lit(1)).alias("events"))
    served = (
        events.select("id", "technician_id", "action").distinct()
        .join(star.link.select("history_id", "sensor_id"), F.col("id") == F.col("history_id"))
        .groupBy("technician_id", "action")
        .agg(F.count_distinct("sensor_id").alias("devices"))
    )
    j = counts.join(served, ["technician_id", "action"], "left")
    return j.select("technician_id", "action", "events", F.coalesce("devices", F.lit(0)).alias("devices"))


def guid_case_mismatch_of(star: Star) -> DataFrame:
    d = star.device.select(F.col("id").alias("device_id"), F.col("guid").alias("registered_guid"))
    j = star.link.select("sensor_id", "message_guid").join(d, F.col("sensor_id") == F.col("device_id"))
    differ = (F.col("registered_guid") != F.col("message_guid")) & (
        F.lower("registered_guid") == F.lower("message_guid")
    )
    return j.where(differ).select("device_id", "registered_guid", "message_guid").distinct()


def duplicate_service_ids_of(event: DataFrame) -> DataFrame:
    g = event.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_set("action")).alias("actions"),
        F.min("serviced").alias("first_serviced"),
        F.max("serviced").alias("last_serviced"),
    )
    return g.where(F.col("copies") >= 2)


def sku_variants_of(device: DataFrame) -> DataFrame:
    """Normalised SKUs written in two or more raw forms, with device rows."""
    g = device.groupBy(F.upper(strip_blanks("sku")).alias("sku")).agg(
        F.array_sort(F.collect_set("sku")).alias("variants"),
        F.count(F.lit(1)).alias("devices"),
    )
    return g.where(F.size("variants") >= 2)


def site_sensor_coverage_of(star: Star, reading: DataFrame, from_ts: int | None = None,
                            to_ts: int | None = None) -> DataFrame:
    """Installed, active and reporting devices per site."""
    sensors = installed_sensors(star, only_active=False)
    window = reading
    if from_ts is not None:
        window = window.where(F.col("ts") >= F.lit(from_ts))
    if to_ts is not None:
        window = window.where(F.col("ts") <= F.lit(to_ts))
    reporting = window.select(F.col("guid").alias("reporting_guid")).distinct()
    j = sensors.join(reporting, F.col("message_guid") == F.col("reporting_guid"), "left")
    return j.groupBy("site_id", "location").agg(
        F.count_distinct("device_id").alias("installed"),
        F.count_distinct(F.when(F.col("active").eqNullSafe(True), F.col("device_id"))).alias("active"),
        F.count_distinct(F.when(F.col("reporting_guid").isNotNull(), F.col("device_id"))).alias("reporting"),
    )


def stale_sensors_of(star: Star, reading: DataFrame, as_of: datetime, minutes: int = 30) -> DataFrame:
    """Installed active sensors without a reading in the ``minutes`` before
    ``as_of`` (exact seconds, both ends included)."""
    hi = as_epoch_seconds(as_of)
    lo = hi - 60 * minutes
    upto = reading.where(F.col("ts") <= F.lit(hi))
    per_guid = upto.groupBy(F.col("guid").alias("reading_guid")).agg(
        F.max("ts").alias("last_ts"),
        F.max(F.when(F.col("ts") >= F.lit(lo), F.lit(True))).alias("fresh"),
    )
    sensors = installed_sensors(star).select("guid", "message_guid", "site_id", "location")
    j = sensors.join(per_guid, F.col("message_guid") == F.col("reading_guid"), "left")
    # Devices or sites registered twice with different texts are still one sensor.
    return j.where(F.col("fresh").isNull()).groupBy("message_guid", "site_id").agg(
        F.min("guid").alias("guid"), F.min("location").alias("location"), F.max("last_ts").alias("last_ts")
    ).select("guid", "site_id", "location", "last_ts")


# Jobs


def orphan_links(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_links_of(load_star(spark, folder))


def multi_install_devices(spark: SparkSession, folder: str) -> DataFrame:
    return multi_install_devices_of(load_star(spark, folder))


def device_service_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return device_service_timeline_of(load_star(spark, folder))


def technician_workload(spark: SparkSession, folder: str) -> DataFrame:
    return technician_workload_of(load_star(spark, folder))


def guid_case_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return guid_case_mismatch_of(load_star(spark, folder))


def duplicate_service_ids(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_service_ids_of(read_table(spark, folder, "service_event"))


def sku_variants(spark: SparkSession, folder: str) -> DataFrame:
    return sku_variants_of(read_table(spark, folder, "sensor_device"))


def site_sensor_coverage(spark: SparkSession, folder: str, from_ts: int | None = None,
                         to_ts: int | None = None) -> DataFrame:
    return site_sensor_coverage_of(load_star(spark, folder), read_table(spark, folder, "reading"),
                                   from_ts, to_ts)


def stale_sensors(spark: SparkSession, folder: str, as_of: datetime | None = None,
                  minutes: int = 30) -> DataFrame:
    reading = read_table(spark, folder, "reading")
    return stale_sensors_of(load_star(spark, folder), reading, as_of or default_as_of(reading), minutes)


# Reference SQL (DuckDB dialect).

ORPHAN_LINKS_SQL = """
SELECT l.id AS link_id,
       l.sensor_id NOT IN (SELECT id FROM sensor_device) AS no_device,
       l.location_id NOT IN (SELECT id FROM sensor_site) AS no_site,
       l.history_id NOT IN (SELECT id FROM service_event) AS no_event,
       l.manufacturer_id NOT IN (SELECT id FROM maker) AS no_maker
FROM sensor_link l
WHERE l.sensor_id NOT IN (SELECT id FROM sensor_device) OR l.location_id NOT IN (SELECT id FROM sensor_site)
   OR l.history_id NOT IN (SELECT id FROM service_event) OR l.manufacturer_id NOT IN (SELECT id FROM maker)
"""

MULTI_INSTALL_DEVICES_SQL = """
SELECT l.sensor_id, count(*) AS installs, count(DISTINCT l.location_id) AS sites,
       min(e.serviced) AS first_installed, max(e.serviced) AS last_installed
FROM sensor_link l JOIN service_event e ON l.history_id = e.id
WHERE e.action = 'INSTALLED' GROUP BY l.sensor_id HAVING count(*) >= 2
"""

DEVICE_SERVICE_TIMELINE_SQL = """
WITH j AS (SELECT l.sensor_id, e.id AS event_id, e.serviced, e.action, l.id AS link_id
           FROM sensor_link l JOIN service_event e ON l.history_id = e.id)
SELECT sensor_id, event_id, serviced, action,
       CAST(row_number() OVER w AS INTEGER) AS seq,
       lag(action) OVER w AS prev_action,
       CAST(serviced - lag(serviced) OVER w AS DOUBLE) / 86400.0 AS gap_days
FROM j WINDOW w AS (PARTITION BY sensor_id ORDER BY serviced, event_id, link_id)
"""

TECHNICIAN_WORKLOAD_SQL = """
WITH e AS (SELECT id, technician_id, upper(trim(action, ' \t')) AS action FROM service_event)
SELECT technician_id, action, count(*) AS events,
       (SELECT count(DISTINCT l.sensor_id) FROM sensor_link l
         WHERE l.history_id IN (SELECT e2.id FROM e e2
                                WHERE e2.technician_id = g.technician_id AND e2.action = g.action)) AS devices
FROM e g GROUP BY technician_id, action
"""

GUID_CASE_MISMATCH_SQL = """
SELECT DISTINCT d.id AS device_id, d.guid AS registered_guid, l.message_guid
FROM sensor_link l JOIN sensor_device d ON l.sensor_id = d.id
WHERE d.guid <> l.message_guid AND lower(d.guid) = lower(l.message_guid)
"""

DUPLICATE_SERVICE_IDS_SQL = """
SELECT id, count(*) AS copies, list_sort(list_distinct(list(action))) AS actions,
       min(serviced) AS first_serviced, max(serviced) AS last_serviced
FROM service_event GROUP BY id HAVING count(*) >= 2
"""

SKU_VARIANTS_SQL = """
SELECT upper(trim(sku, ' \t')) AS sku, list_sort(list_distinct(list(sku))) AS variants, count(*) AS devices
FROM sensor_device GROUP BY upper(trim(sku, ' \t')) HAVING count(DISTINCT sku) >= 2
"""

SITE_SENSOR_COVERAGE_SQL = """
WITH s AS (SELECT st.id AS site_id, st.description AS location, d.id AS device_id, d.active, l.message_guid
           FROM sensor_link l JOIN sensor_device d ON l.sensor_id = d.id
           JOIN service_event e ON l.history_id = e.id JOIN sensor_site st ON l.location_id = st.id
           WHERE e.action = 'INSTALLED')
SELECT site_id, location, count(DISTINCT device_id) AS installed,
       count(DISTINCT device_id) FILTER (WHERE active IS TRUE) AS active,
       count(DISTINCT device_id) FILTER (WHERE message_guid IN (SELECT guid FROM reading)) AS reporting
FROM s GROUP BY site_id, location
"""

STALE_SENSORS_SQL = """
WITH a AS (SELECT CAST(max(ts) AS BIGINT) AS hi FROM reading WHERE ts <= floor(epoch(created))),
     s AS (SELECT d.guid, l.message_guid, st.id AS site_id, st.description AS location
           FROM sensor_link l JOIN sensor_device d ON l.sensor_id = d.id
           JOIN service_event e ON l.history_id = e.id JOIN sensor_site st ON l.location_id = st.id
           WHERE d.active AND e.action = 'INSTALLED')
SELECT min(s.guid) AS guid, s.site_id, min(s.location) AS location,
       (SELECT max(r.ts) FROM reading r WHERE r.guid = s.message_guid AND r.ts <= (SELECT hi FROM a)) AS last_ts
FROM s
WHERE NOT EXISTS (SELECT 1 FROM reading r WHERE r.guid = s.message_guid
                  AND r.ts >= (SELECT hi FROM a) - 1800 AND r.ts <= (SELECT hi FROM a))
GROUP BY s.message_guid, s.site_id
"""
