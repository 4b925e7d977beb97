"""Temperatures over time: on a regular grid, and against the neighbours.

``regular_temperature_series`` bridges short gaps between a device's readings,
and ``sensor_peer_deviation`` compares every sensor with the others at its site.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermolake.functions import cents, epoch_day, truncated_mean
from thermolake.operators.medians import exact_medians
from thermolake.operators.sequence import ordered_with_previous
from thermolake.operators.star import installed_sensors, load_star, per_guid_totals
from thermolake.tables import read_table

DAY = 86400
GRID_SECONDS = 3600
BRIDGED_SECONDS = 21600
LEAST_PEERS = 2


def on_grid(reading: DataFrame, step: int, max_gap: int) -> DataFrame:
    """guid, ts, temp and gap at every multiple of ``step`` seconds that a
    measurement hits (gap 0) or that lies between two measurements at most
    ``max_gap`` apart, where temp is on the straight line between them.

    A measurement that was loaded again counts once, with the temp of the
    highest id. Each one fills the grid back to the measurement before it, so a
    row makes at most ``max_gap / step`` others, and a busy device's rows are
    put in order day by day."""
    latest = F.max(F.struct("id", "temp"))
    measured = reading.groupBy("guid", "ts").agg(latest["temp"].alias("temp"))
    measured = measured.select("guid", "ts", cents("temp").alias("cents"))
    placed = ordered_with_previous(measured, ["guid"], ["ts"], F.floor(F.col("ts") / DAY), ["ts", "cents"])

    width = F.col("ts") - F.col("prev_ts")
    bridged = F.coalesce(width <= max_gap, F.lit(False))
    # Counted in steps: the first grid time after the measurement before, or
    # this very second, and the last one up to now.
    last = F.floor(F.col("ts") / step)
    first = F.when(bridged, F.floor(F.col("prev_ts") / step) + 1).otherwise(F.ceil(F.col("ts") / step))
    filled = placed.withColumn("first", first).withColumn("last", last).where("first <= last")
    filled = filled.withColumn("place", F.explode(F.sequence("first", "last"))).withColumn("at", F.col("place") * step)
    weighted = F.col("prev_cents") * (F.col("ts") - F.col("at")) + F.col("cents") * (F.col("at") - F.col("prev_ts"))
    hit = F.col("at") == F.col("ts")
    return filled.select(
        "guid",
        F.col("at").alias("ts"),
        truncated_mean(F.when(hit, F.col("cents")).otherwise(weighted), F.when(hit, 1).otherwise(width)).alias("temp"),
        F.when(hit, 0).otherwise(width).cast("long").alias("gap"),
    )


def _middles_of_others(daily: DataFrame, peers: int) -> DataFrame:
    """``daily`` (guid, site_id, day, cents) with ``twice``: two times the median
    of the other sensors' cents at that site and day.

    Leaving one value out moves the median by at most one place, so the values
    around the middle of the whole site answer for every sensor. They come from
    the counts of equal means, of which a site has at most 200,000 a day."""
    site = ["site_id", "day"]
    counts = daily.groupBy(*site, "cents").agg(F.count("*").alias("size"))
    whole = Window.partitionBy(*site)
    counts = counts.select("*", F.sum("size").over(whole.orderBy("cents")).alias("upto"), F.sum("size").over(whole).alias("n"))
    half = F.floor(F.col("n") / 2)
    value_at = lambda place: F.min(F.when(F.col("upto") >= place, F.col("cents")))
    middle = counts.groupBy(*site, "n").agg(*(value_at(half + k).alias(f"m{k}") for k in range(3)))
    middle = middle.where(F.col("n") > max(peers, 1))

    own, m0, m1, m2 = (F.col(name) for name in ("cents", "m0", "m1", "m2"))
    # Of an even number the two middle values are m0 and m1, and the one on the
    # other side stays in the middle. Of an odd number it is m1 alone.
    of_even = 2 * F.when(own <= m0, m1).otherwise(m0)
    of_odd = F.when(own < m1, m1 + m2).when(own > m1, m0 + m1).otherwise(m0 + m2)
    return daily.join(middle, site).withColumn("twice", F.when(F.col("n") % 2 == 0, of_even).otherwise(of_odd))


def peer_deviations(daily: DataFrame, peers: int) -> DataFrame:
    """Per sensor and site the median, over days, of the distance between its
    day mean and the median of the others, on days with ``peers`` others."""
    compared = _middles_of_others(daily, peers).withColumn("away", 2 * F.col("cents") - F.col("twice"))
    typical = exact_medians(compared, ["guid", "site_id"], "away")
    # ``median`` is in halves of hundredths and may itself end in a half.
    deviation = (2 * F.col("median")).cast("long").cast("decimal(18,0)") * F.lit(Decimal("0.0025"))
    return typical.select("guid", "site_id", F.col("n").alias("days"), deviation.cast("decimal(8,4)").alias("deviation"))


# Jobs


def regular_temperature_series(spark: SparkSession, folder: str, step: int = GRID_SECONDS, max_gap: int = BRIDGED_SECONDS) -> DataFrame:
    """Every device's temperature on a regular time grid, short gaps bridged."""
    return on_grid(read_table(spark, folder, "reading"), step, max_gap)


def sensor_peer_deviation(spark: SparkSession, folder: str, peers: int = LEAST_PEERS) -> DataFrame:
    """How far each installed sensor runs from the others at its site."""
    sensors = installed_sensors(load_star(spark, folder)).select(F.col("message_guid").alias("guid"), "site_id").distinct()
    totals = per_guid_totals(read_table(spark, folder, "reading").withColumn("day", epoch_day("ts")), "day")
    means = totals.select("guid", "day", cents(truncated_mean("cents_sum", "n")).alias("cents"))
    return peer_deviations(means.join(sensors, "guid"), peers)


# Reference SQL (DuckDB dialect) over the stored tables.

REGULAR_TEMPERATURE_SERIES_SQL = f"""
WITH m AS (SELECT guid, ts, CAST(arg_max(temp, id) * 100 AS BIGINT) AS c FROM reading GROUP BY ALL),
     g AS (SELECT guid, unnest(range((min(ts) // {GRID_SECONDS}) * {GRID_SECONDS}, max(ts) + 1, {GRID_SECONDS})) AS t FROM m GROUP BY guid),
     b AS (SELECT g.guid, g.t, m.ts AS t0, m.c AS c0 FROM g ASOF JOIN m ON g.guid = m.guid AND g.t >= m.ts),
     n AS (SELECT b.*, m.ts AS t1, m.c AS c1 FROM b ASOF JOIN m ON b.guid = m.guid AND b.t <= m.ts)
SELECT guid, t AS ts,
       CAST((CASE WHEN t1 = t0 THEN c0 ELSE (c0 * (t1 - t) + c1 * (t - t0)) // (t1 - t0) END) * 0.01 AS DECIMAL(5,2)) AS temp,
       t1 - t0 AS gap
FROM n WHERE t1 - t0 <= {BRIDGED_SECONDS}
"""

SENSOR_PEER_DEVIATION_SQL = f"""
WITH s AS (SELECT DISTINCT l.message_guid AS guid, l.location_id AS site_id
           FROM sensor_link l JOIN sensor_device d ON l.sensor_id = d.id AND d.active
           JOIN service_event e ON l.history_id = e.id AND e.action = 'INSTALLED' JOIN sensor_site p ON l.location_id = p.id),
     r AS (SELECT guid, CAST(make_timestamp(ts * 1000000) AS DATE) AS day, CAST(trunc(sum(CAST(temp * 100 AS BIGINT)) / count(*)) AS BIGINT) AS c
           FROM reading GROUP BY ALL),
     d AS (SELECT guid, site_id, day, c FROM s JOIN r USING (guid)),
     v AS (SELECT a.guid, a.site_id, a.day, any_value(a.c) - median(b.c) AS away
           FROM d a JOIN d b ON a.site_id = b.site_id AND a.day = b.day AND a.guid <> b.guid
           GROUP BY ALL HAVING count(*) >= {LEAST_PEERS})
SELECT guid, site_id, count(*) AS days, CAST(median(away) / 100 AS DECIMAL(8,4)) AS deviation FROM v GROUP BY ALL
"""
