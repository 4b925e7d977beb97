"""Readings in the light of what happened to their device: where it was
installed, how a calibration moved it, how its clock runs, and when it was hot.

Each job follows every device along its own time. A device that sends a large
share of all readings is split by day, and what one day hands to the next (the
last install, a running total, an open spell) travels in a small table with a
row per device and day.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermolake.functions import cents, epoch_seconds, epoch_to_timestamp, truncated_mean
from thermolake.operators.medians import exact_medians
from thermolake.operators.star import Star, active_devices, events_with_action, load_star
from thermolake.tables import read_table

DAY = 86400
CALIBRATIONS = ("CALIBRATED", "RE-CALIBRATED")
HOT_LIMIT = Decimal("100.00")
HOT_GAP_SECONDS = 600
CALIBRATION_DAYS = 7


def _day(seconds: str) -> Column:
    return F.floor(F.col(seconds) / DAY)


def installs(star: Star) -> DataFrame:
    """guid, installed_at, link_id and site_id of every install of an active
    device at a known site; of several at the same time, the one with the
    largest link id."""
    link = star.link.select(F.col("id").alias("link_id"), "sensor_id", "history_id", F.col("location_id").alias("site_id"), F.col("message_guid").alias("guid"))
    link = link.join(active_devices(star.device).select(F.col("id").alias("sensor_id")), "sensor_id", "left_semi")
    link = link.join(star.site.select(F.col("id").alias("site_id")), "site_id", "left_semi")
    events = events_with_action(star.event).select(F.col("id").alias("history_id"), F.col("serviced").alias("installed_at"))
    latest = F.max(F.struct("link_id", "site_id")).alias("last")
    return link.join(events, "history_id").groupBy("guid", "installed_at").agg(latest).select("guid", "installed_at", "last.*")


def readings_at_site(reading: DataFrame, installed: DataFrame) -> DataFrame:
    """Each reading with the latest install of its guid at or before its ts.

    Every day on which a device sends gets the installs of that day and the
    last one before it, so a reading meets only these."""
    days = reading.select("guid", _day("ts").alias("day")).distinct()
    install = F.struct("installed_at", "link_id", "site_id")
    by_day = installed.groupBy("guid", _day("installed_at").alias("day")).agg(F.sort_array(F.collect_list(install)).alias("own"))
    earlier = Window.partitionBy("guid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.element_at("own", -1), ignorenulls=True).over(earlier)
    known = days.join(by_day, ["guid", "day"], "full").withColumn("carried", last)
    known = known.select("guid", "day", F.array_compact(F.concat(F.array("carried"), F.coalesce("own", F.array()))).alias("installs")).where(F.size("installs") > 0)
    placed = reading.withColumn("day", _day("ts")).join(known, ["guid", "day"])
    at = placed.withColumn("at", F.try_element_at(F.filter("installs", lambda i: i["installed_at"] <= F.col("ts")), F.lit(-1)))
    return at.where("at IS NOT NULL").select(
        F.col("id").alias("reading_id"), "guid", "ts", "temp", "at.link_id", "at.site_id", epoch_to_timestamp("at.installed_at").alias("installed")
    )


def hot_spells(reading: DataFrame, limit: Decimal, gap_seconds: int) -> DataFrame:
    """Longest runs of a guid's measurements at or above ``limit``, none more
    than ``gap_seconds`` after the one before.

    Spells are found within stretches of a day or more (longer than the gap).
    Only those that touch the first or last measurement of a stretch can go on
    in the next, and only they are joined across stretches."""
    stretch = F.floor(F.col("ts") / max(DAY, gap_seconds + 1))
    measured = reading.groupBy("guid", "ts").agg(F.max("temp").alias("temp")).withColumn("stretch", stretch)
    order = Window.partitionBy("guid", "stretch").orderBy("ts")
    hot = F.col("temp") >= F.lit(limit)
    near = F.col("ts") - F.lag("ts").over(order) <= gap_seconds
    begins = hot & ~F.coalesce(F.lag(hot).over(order) & near, F.lit(False))
    marked = measured.select(
        "*", hot.alias("hot"), begins.alias("begins"), F.lag("ts").over(order).isNull().alias("first"), F.lead("ts").over(order).isNull().alias("last")
    )
    numbered = marked.withColumn("piece", F.sum(F.col("begins").cast("int")).over(order)).where("hot")
    figures = [F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("measurements").alias("measurements"), F.max("peak").alias("peak")]
    pieces = numbered.groupBy("guid", "stretch", "piece").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("measurements"), F.max("temp").alias("peak"),
        F.bool_or("first").alias("open_left"), F.bool_or("last").alias("open_right"),
    )
    along = Window.partitionBy("guid").orderBy("start_ts")
    goes_on = F.col("open_left") & F.lag("open_right").over(along) & (F.col("start_ts") - F.lag("end_ts").over(along) <= gap_seconds)
    edges = pieces.where("open_left OR open_right").withColumn("new", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
    joined = edges.withColumn("spell", F.sum("new").over(along)).groupBy("guid", "spell").agg(*figures)
    spells = pieces.where("NOT (open_left OR open_right)").select("guid", "start_ts", "end_ts", "measurements", "peak").union(joined.drop("spell"))
    return spells.select("guid", "start_ts", "end_ts", (F.col("end_ts") - F.col("start_ts")).alias("seconds"), "measurements", "peak")


def totals_before(reading: DataFrame, times: DataFrame) -> DataFrame:
    """For each (guid, at) in ``times``: the number of the guid's readings with
    ts before ``at``, and the sum of their temperatures in hundredths.

    Whole days come from daily totals; only readings on the day of an asked
    time are put in order. The asked guids and days are hashed, so that all other
    readings pass by them unsorted."""
    rows = reading.select("guid", "ts", cents("temp").alias("cents"), _day("ts").alias("day"))
    asked = times.select("guid", "at", _day("at").alias("day")).distinct()
    rows = rows.join(asked.select("guid").distinct().hint("shuffle_hash"), "guid", "left_semi")
    daily = rows.groupBy("guid", "day").agg(F.count("*").alias("n"), F.sum("cents").alias("cents"))
    asked_days = asked.select("guid", "day").distinct()
    earlier = Window.partitionBy("guid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = daily.join(asked_days.withColumn("asked", F.lit(True)), ["guid", "day"], "full").select(
        "guid", "day", "asked", F.sum("n").over(earlier).alias("days_n"), F.sum("cents").over(earlier).alias("days_cents")
    )
    zero = F.lit(0).cast("long")
    same_day = rows.join(asked_days.hint("shuffle_hash"), ["guid", "day"], "left_semi").select("guid", "day", "ts", F.lit(1).alias("n"), "cents")
    together = same_day.union(asked.select("guid", "day", "at", F.lit(0), zero))
    upto = Window.partitionBy("guid", "day").orderBy("ts", "n").rowsBetween(Window.unboundedPreceding, 0)
    inside = together.select("guid", "day", F.col("ts").alias("at"), "n", F.sum("n").over(upto).alias("day_n"), F.sum("cents").over(upto).alias("day_cents")).where("n = 0")
    sums = inside.join(carried.where("asked"), ["guid", "day"])
    add = lambda a, b: (F.coalesce(a, zero) + F.coalesce(b, zero)).alias(a[4:])
    return sums.select("guid", "at", add("day_n", "days_n"), add("day_cents", "days_cents"))


def calibration_shifts(reading: DataFrame, event: DataFrame, link: DataFrame, days: int) -> DataFrame:
    """Mean temperature of each device in the ``days`` before and after every
    calibration with readings on both sides."""
    calibrated = event.where(F.col("action").isin(*CALIBRATIONS)).select(F.col("id").alias("history_id"), "serviced")
    calibrated = link.select("history_id", F.col("message_guid").alias("guid")).join(calibrated, "history_id").select("guid", "serviced").distinct()
    width = days * DAY
    edges = F.array(*(F.struct(F.lit(k).alias("edge"), (F.col("serviced") + (k - 1) * width).alias("at")) for k in range(3)))
    edges = calibrated.select("guid", "serviced", F.inline(edges))
    sums = edges.join(totals_before(reading, edges), ["guid", "at"])
    value = lambda name, k: F.max(F.when(F.col("edge") == k, F.col(name)))
    between = [(value(name, k + 1) - value(name, k)).alias(f"{name}_{side}") for k, side in enumerate(("before", "after")) for name in ("n", "cents")]
    both = sums.groupBy("guid", "serviced").agg(*between).where("n_before > 0 AND n_after > 0")
    means = both.select(
        "guid", "serviced", F.col("n_before").alias("readings_before"), F.col("n_after").alias("readings_after"),
        truncated_mean("cents_before", "n_before").alias("mean_before"), truncated_mean("cents_after", "n_after").alias("mean_after"),
    )
    return means.withColumn("shift", (F.col("mean_after") - F.col("mean_before")).cast("decimal(6,2)"))


def clock_drift(reading: DataFrame) -> DataFrame:
    """Per guid the median gap from measurement to load in seconds, and the
    slope of the daily medians in seconds per day: negative for a clock that
    runs fast."""
    gaps = reading.where("created IS NOT NULL").select("guid", F.to_date("created").alias("date"), (epoch_seconds("created") - F.col("ts")).alias("gap"))
    typical = exact_medians(gaps, ["guid"], "gap").select("guid", F.col("n").alias("readings"), F.col("median").alias("typical_gap"))
    daily = exact_medians(gaps, ["guid", "date"], "gap").select("guid", F.unix_date("date").alias("x"), (2 * F.col("median")).alias("y"))
    whole = lambda c: F.sum(c.cast("decimal(20,0)"))
    x, y, days = F.col("x").cast("long"), F.col("y").cast("long"), F.count("*")
    # Sums of whole numbers (y is twice the median) leave one rounding, at the end.
    rise, run = days * whole(x * y) - whole(x) * whole(y), days * whole(x * x) - whole(x) * whole(x)
    drift = F.round(F.when(run > 0, rise.cast("double") / (2 * run).cast("double")), 6)
    return typical.join(daily.groupBy("guid").agg(days.alias("days"), drift.alias("drift")), "guid")


# Jobs


def readings_at_installed_site(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading at the site where its device was installed at that time."""
    return readings_at_site(read_table(spark, folder, "reading"), installs(load_star(spark, folder)))


def temperature_excursions(spark: SparkSession, folder: str, limit: Decimal = HOT_LIMIT, gap_seconds: int = HOT_GAP_SECONDS) -> DataFrame:
    """Spells in which a device stays at or above ``limit``."""
    return hot_spells(read_table(spark, folder, "reading"), limit, gap_seconds)


def calibration_shift(spark: SparkSession, folder: str, days: int = CALIBRATION_DAYS) -> DataFrame:
    """How far each calibration moved its device's readings."""
    return calibration_shifts(read_table(spark, folder, "reading"), read_table(spark, folder, "service_event"), read_table(spark, folder, "sensor_link"), days)


def device_clock_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Devices' clocks against the time at which their readings are loaded."""
    return clock_drift(read_table(spark, folder, "reading"))


# Reference SQL (DuckDB dialect) over the stored tables.

READINGS_AT_INSTALLED_SITE_SQL = """
WITH i AS (SELECT l.message_guid AS guid, e.serviced, max(l.id) AS link_id
           FROM sensor_link l JOIN service_event e ON l.history_id = e.id AND e.action = 'INSTALLED'
           WHERE l.sensor_id IN (SELECT id FROM sensor_device WHERE active)
             AND l.location_id IN (SELECT id FROM sensor_site)
           GROUP BY ALL)
SELECT r.id AS reading_id, r.guid, r.ts, r.temp, i.link_id, l.location_id AS site_id,
       make_timestamp(i.serviced * 1000000) AS installed
FROM reading r ASOF JOIN i ON r.guid = i.guid AND r.ts >= i.serviced JOIN sensor_link l ON l.id = i.link_id
"""

TEMPERATURE_EXCURSIONS_SQL = f"""
WITH m AS (SELECT guid, ts, max(temp) AS temp FROM reading GROUP BY ALL),
     p AS (SELECT *, lag(ts) OVER w AS prev_ts, lag(temp) OVER w AS prev_temp FROM m WINDOW w AS (PARTITION BY guid ORDER BY ts)),
     s AS (SELECT *, count(*) FILTER (WHERE prev_ts IS NULL OR prev_temp < {HOT_LIMIT} OR ts - prev_ts > {HOT_GAP_SECONDS})
                     OVER (PARTITION BY guid ORDER BY ts) AS spell
           FROM p WHERE temp >= {HOT_LIMIT})
SELECT guid, min(ts) AS start_ts, max(ts) AS end_ts, max(ts) - min(ts) AS seconds, count(*) AS measurements, max(temp) AS peak
FROM s GROUP BY guid, spell
"""

CALIBRATION_SHIFT_SQL = f"""
WITH c AS (SELECT DISTINCT l.message_guid AS guid, e.serviced FROM service_event e JOIN sensor_link l ON l.history_id = e.id
           WHERE e.action IN ('CALIBRATED', 'RE-CALIBRATED')),
     w AS (SELECT c.guid, c.serviced, CAST(r.temp * 100 AS BIGINT) AS cents, r.ts < c.serviced AS before
           FROM c JOIN reading r ON r.guid = c.guid AND r.ts >= c.serviced - {CALIBRATION_DAYS * DAY} AND r.ts < c.serviced + {CALIBRATION_DAYS * DAY}),
     s AS (SELECT guid, serviced, count(*) FILTER (WHERE before) AS readings_before, count(*) FILTER (WHERE NOT before) AS readings_after,
                  sum(cents) FILTER (WHERE before) AS b, sum(cents) FILTER (WHERE NOT before) AS a
           FROM w GROUP BY ALL),
     t AS (SELECT *, CAST(trunc(b / readings_before) AS BIGINT) AS mb, CAST(trunc(a / readings_after) AS BIGINT) AS ma
           FROM s WHERE readings_before > 0 AND readings_after > 0)
SELECT guid, serviced, readings_before, readings_after, CAST(mb * 0.01 AS DECIMAL(5,2)) AS mean_before,
       CAST(ma * 0.01 AS DECIMAL(5,2)) AS mean_after, CAST((ma - mb) * 0.01 AS DECIMAL(6,2)) AS shift
FROM t
"""

DEVICE_CLOCK_DRIFT_SQL = """
WITH g AS (SELECT guid, CAST(created AS DATE) AS d, CAST(floor(epoch(created)) AS BIGINT) - ts AS gap FROM reading WHERE created IS NOT NULL),
     daily AS (SELECT guid, d, median(gap) AS m FROM g GROUP BY ALL),
     slopes AS (SELECT guid, count(*) AS days, round(CASE WHEN count(*) > 1 THEN regr_slope(m, d - DATE '2026-01-01') END, 6) AS drift FROM daily GROUP BY guid)
SELECT guid, count(*) AS readings, median(gap) AS typical_gap, any_value(days) AS days, any_value(drift) AS drift
FROM g JOIN slopes USING (guid) GROUP BY guid
"""
