"""Daily temperature statistics per device, kept up to date load by load.

A load rewrites only the days that its readings were measured on. A late or
repeated reading may replace one that an earlier load brought, so every stored
row carries its day's measurements beside the figures: at most 86,400, as
measurements are told apart by whole seconds. Queries that ask for the figures
alone do not read them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.functions import cents, epoch_day, truncated_mean
from thermolake.functions.time import day_number
from thermolake.plans.range_table import RangeTable
from thermolake.session import new_work_folder
from thermolake.tables import read_table

_FIGURES = (
    "guid string, day date, measurements bigint, min_temp decimal(5,2), max_temp decimal(5,2), "
    "avg_temp decimal(5,2), loads bigint, last_load date"
)
_STORED = f"{_FIGURES}, measured array<struct<ts:bigint,id:bigint,temp:decimal(5,2)>>, load_days array<date>, day_number int"


def rollup_table(spark: SparkSession, root: str) -> RangeTable:
    return RangeTable(spark, root, _STORED, "day_number")


def figures(table: RangeTable) -> DataFrame:
    """One row per guid and day."""
    return table.rows().select(*(column.split()[0] for column in _FIGURES.split(", ")))


def apply_load(table: RangeTable, reading: DataFrame, load: date) -> list[int]:
    """Bring the readings of the load of day ``load`` into the table and return
    the days rewritten, counted from 1970. Applying a load again, or an earlier
    one late, gives the same table."""
    measured = F.array(F.struct("ts", "id", "temp")).alias("measured")
    fresh = reading.select("guid", day_number("ts").alias("day_number"), measured, F.lit(True).alias("fresh"), F.lit(None).cast("array<date>").alias("load_days"))
    days = [row[0] for row in fresh.select("day_number").distinct().collect()]

    def merged(stored: DataFrame) -> DataFrame:
        # Stored days move as one row each, and only those with new readings are
        # worked out again.
        known = stored.select("guid", "day_number", "measured", F.lit(False).alias("fresh"), "load_days")
        by_day = known.unionByName(fresh).groupBy("guid", "day_number").agg(
            F.flatten(F.collect_list("measured")).alias("all"), F.bool_or("fresh").alias("fresh"), F.max("load_days").alias("load_days"),
        )
        by_day = by_day.withColumn("all", F.when(F.col("fresh"), F.sort_array("all")).otherwise(F.col("all")))
        # Of readings with one ts, the last in order has the highest id.
        last = lambda m, k: ~F.get("all", k + 1)["ts"].eqNullSafe(m["ts"])
        by_day = by_day.withColumn("measured", F.when(F.col("fresh"), F.filter("all", last)).otherwise(F.col("all")))
        before = F.coalesce("load_days", F.array().cast("array<date>"))
        all_loads = F.when(F.col("fresh"), F.array_union(before, F.array(F.lit(load)))).otherwise(before)
        by_day = by_day.withColumn("load_days", F.array_sort(all_loads))
        total = F.aggregate("measured", F.lit(0).cast("long"), lambda sum, m: sum + F.coalesce(cents(m["temp"]), F.lit(0)))
        return by_day.select(
            "guid", F.date_from_unix_date("day_number").alias("day"), F.size("measured").cast("long").alias("measurements"),
            F.array_min("measured.temp").alias("min_temp"), F.array_max("measured.temp").alias("max_temp"),
            F.when(F.array_max("measured.temp").isNotNull(), truncated_mean(total, F.size("measured"))).alias("avg_temp"),
            F.size("load_days").cast("long").alias("loads"), F.element_at("load_days", -1).alias("last_load"),
            "measured", "load_days", "day_number",
        )

    return table.merge(days, merged)


def daily_rollup_refresh(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Apply the stored readings to the table at ``target`` one load at a time.
    A load is what was loaded on one day; readings without a load time belong to
    the day they were measured on."""
    loads = new_work_folder(spark, "loads-by-day")
    reading = read_table(spark, folder, "reading").withColumn("load", F.coalesce(F.to_date("created"), epoch_day("ts")))
    # Stored by load once, so that no load has to look through all others.
    reading.select("id", "guid", "ts", "temp", "load").hint("rebalance", F.col("load")).write.partitionBy("load").parquet(loads)
    by_load = spark.read.schema("id long, guid string, ts long, temp decimal(5,2), load date").parquet(loads)
    table = rollup_table(spark, target or new_work_folder(spark, "daily-rollup"))
    for row in by_load.select("load").distinct().orderBy("load").collect():
        apply_load(table, by_load.where(F.col("load") == F.lit(row.load)), row.load)
    return figures(table)


DAILY_ROLLUP_REFRESH_SQL = """
WITH r AS (SELECT *, CAST(make_timestamp(ts * 1000000) AS DATE) AS day FROM reading),
     m AS (SELECT guid, day, ts, arg_max(temp, id) AS temp FROM r GROUP BY ALL),
     l AS (SELECT guid, day, coalesce(CAST(created AS DATE), day) AS load FROM r),
     a AS (SELECT guid, day, count(DISTINCT load) AS loads, max(load) AS last_load FROM l GROUP BY ALL)
SELECT guid, day, count(*) AS measurements, min(temp) AS min_temp, max(temp) AS max_temp,
       CAST(trunc(sum(CAST(temp * 100 AS BIGINT)) / count(*)) * 0.01 AS DECIMAL(5,2)) AS avg_temp,
       any_value(loads) AS loads, any_value(last_load) AS last_load
FROM m JOIN a USING (guid, day) GROUP BY guid, day
"""
