"""The star schema: devices, sites, service events and makers around the
bridge table, and the join of readings onto installed, active sensors.

A bridge row links one device to one service event at one site with one maker.
A device counts as *installed* at a site through each bridge row whose service
event has the action ``INSTALLED`` exactly, and as *active* only when its flag
is true (false and null both drop). Joins are inner and count every match, so
a device installed twice has every reading counted once per install.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.functions import cents
from thermolake.tables import read_table

INSTALLED = "INSTALLED"


@dataclass(frozen=True)
class Star:
    """The dimension and bridge tables of the warehouse."""

    device: DataFrame
    site: DataFrame
    event: DataFrame
    maker: DataFrame
    link: DataFrame


def load_star(spark: SparkSession, folder: str) -> Star:
    return Star(
        device=read_table(spark, folder, "sensor_device"),
        site=read_table(spark, folder, "sensor_site"),
        event=read_table(spark, folder, "service_event"),
        maker=read_table(spark, folder, "maker"),
        link=read_table(spark, folder, "sensor_link"),
    )


def active_devices(device: DataFrame) -> DataFrame:
    """Devices whose active flag is true; false and null both drop."""
    return device.where(F.col("active").eqNullSafe(True))


def events_with_action(event: DataFrame, action: str = INSTALLED) -> DataFrame:
    """Service events whose action equals ``action`` exactly."""
    return event.where(F.col("action") == F.lit(action))


def installed_sensors(star: Star, with_maker: bool = False, only_active: bool = True) -> DataFrame:
    """One row per bridge row of an installed (and by default active) device.

    Columns: link_id, message_guid, device_id, guid, sku, mac, active,
    site_id, lat, long, location, installed_at (epoch seconds), and with the
    maker join also maker_name. Bridge rows whose device, event, site or maker
    is missing drop out, as in an inner join.
    """
    link = star.link.select(
        F.col("id").alias("link_id"),
        "sensor_id",
        "manufacturer_id",
        "location_id",
        "history_id",
        "message_guid",
    )
    events = events_with_action(star.event).select(
        F.col("id").alias("event_id"), F.col("serviced").alias("installed_at")
    )
    devices = active_devices(star.device) if only_active else star.device
    devices = devices.select(
        F.col("id").alias("device_id"), "guid", "sku", "mac", "active"
    )
    sites = star.site.select(
        F.col("id").alias("site_id"), "lat", "long", F.col("description").alias("location")
    )
    joined = (
        link.join(events, link.history_id == events.event_id)
        .join(devices, F.col("sensor_id") == F.col("device_id"))
        .join(sites, F.col("location_id") == F.col("site_id"))
    )
    cols = [
        "link_id", "message_guid", "device_id", "guid", "sku", "mac", "active",
        "site_id", "lat", "long", "location", "installed_at", "manufacturer_id",
    ]
    if with_maker:
        makers = star.maker.select(F.col("id").alias("maker_id"), F.col("name").alias("maker_name"))
        joined = joined.join(makers, F.col("manufacturer_id") == F.col("maker_id"))
        cols.append("maker_name")
    return joined.select(*cols)


def per_guid_totals(reading: DataFrame, *keys: str) -> DataFrame:
    """Readings reduced to one row per (guid, *keys): exact sum of hundredths,
    row count, min and max temp.

    Grouped reports join these partial totals instead of raw readings: the
    aggregate runs map-side before any shuffle, so a device that sends a large
    share of all rows costs one partial row per task, and the join that
    follows is between two fleet-sized tables. Adding up partials over the
    fan-out of the star gives exactly the totals of joining raw rows.
    """
    return reading.groupBy("guid", *keys).agg(
        F.sum(cents("temp")).alias("cents_sum"),
        F.count(F.lit(1)).alias("n"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
    )


def join_readings(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Inner join of readings (or per-guid totals) to installed sensors on the
    bridge's message guid, exact and case-sensitive. The sensors are hashed:
    sorting would take all readings of a busy device into one task's memory."""
    return readings.join(sensors.hint("shuffle_hash"), readings["guid"] == sensors["message_guid"]).drop(
        readings["guid"]
    )
