"""The warehouse as Spark catalog tables: schema creation, truncate-and-load,
clustered layout, view registration and post-load checks.

A warehouse is a catalog database whose location is a folder under the
cluster's checkpoint root (or any shared folder the caller names). Tables are
Parquet; loads replace a table's contents with ``INSERT OVERWRITE`` so that
repeating a load gives the same table.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermolake.functions.time import day_number, ntz_literal
from thermolake.operators.checks import with_problems
from thermolake.operators.identity import assign_identity
from thermolake.operators.star import Star, load_star
from thermolake.plans import reports
from thermolake.plans.common import default_as_of
from thermolake.plans.ingest import load_time
from thermolake.plans.range_table import RangeTable
from thermolake.session import new_work_folder
from thermolake.sources.csv_tables import checked_csv_rows, csv_load_errors, typed_csv_rows
from thermolake.tables import LOAD_ERROR_DDL, READING, STAR_TABLES, WAREHOUSE_NAMES, TableSpec, read_table

# About 128 MB of readings.
ROWS_PER_FILE = 8_000_000
VIEW_NAMES = ("sensor_msg_detail", "sensor_msg_count", "sensor_avg_temp", "sensor_avg_temp_current", "message_latency")


def create_star_schema(spark: SparkSession, database: str, location: str) -> None:
    """Drop the database with its contents, recreate it at ``location`` and
    create the six empty typed tables and the load-error log."""
    spark.sql(f"DROP DATABASE IF EXISTS `{database}` CASCADE")
    spark.sql(f"CREATE DATABASE `{database}` LOCATION '{location}'")
    for spec in (*STAR_TABLES, READING):
        name = WAREHOUSE_NAMES[spec.name]
        spark.sql(f"CREATE TABLE `{database}`.`{name}` ({spec.ddl()}) USING parquet")
    spark.sql(f"CREATE TABLE `{database}`.`load_error` ({LOAD_ERROR_DDL}) USING parquet")


def truncate_reload(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Replace the table's contents with ``rows``: empty it, then write."""
    target = spark.table(table)
    spark.sql(f"TRUNCATE TABLE {table}")
    rows.select(*target.columns).write.insertInto(table, overwrite=True)


def write_clustered(df: DataFrame, path: str, key: str = "ts", partitions: int | None = None) -> None:
    """Write ``df`` range-partitioned and sorted on ``key``: every file holds
    one key range in ascending order, so min/max statistics let time filters
    skip whole files. The range bounds come from sampling, so a busy key
    value cannot pile a large share of the rows into one file unless the
    value itself repeats that often. Without ``partitions``, the number of
    files follows the number of rows."""
    n = partitions or max(1, -(-df.count() // ROWS_PER_FILE))
    df.repartitionByRange(n, key).sortWithinPartitions(key).write.mode("overwrite").parquet(path)


def file_layout(spark: SparkSession, path: str, key: str = "ts") -> DataFrame:
    """Rows and key range of every file of a written table, ranked by key."""
    files = spark.read.parquet(path).groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(key).alias("min_key"), F.max(key).alias("max_key")
    )
    # One row per written file, so a global window is cheap here.
    rank = F.row_number().over(Window.orderBy("min_key", "max_key", "file"))
    return files.select(rank.cast("bigint").alias("file_rank"), "rows",
                        F.col("min_key").cast("bigint").alias("min_key"),
                        F.col("max_key").cast("bigint").alias("max_key"))


def register_views(spark: SparkSession, star: Star, reading: DataFrame, as_of: datetime) -> dict[str, DataFrame]:
    """Drop and recreate the five report views; returns them by name."""
    views = {
        "sensor_msg_detail": reports.sensor_msg_detail_of(star, reading),
        "sensor_msg_count": reports.sensor_msg_count_of(star, reading),
        "sensor_avg_temp": reports.sensor_avg_temp_of(star, reading),
        "sensor_avg_temp_current": reports.sensor_avg_temp_current_of(star, reading, as_of),
        "message_latency": reports.message_latency_of(reading),
    }
    for name, df in views.items():
        spark.catalog.dropTempView(name)
        df.createOrReplaceTempView(name)
    return views


def row_counts(relations: dict[str, DataFrame]) -> DataFrame:
    """``COUNT(*)`` of each relation, as (relation, row_count) rows."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("relation"), "row_count")
             for name, df in relations.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_star_table(spark: SparkSession, database: str, spec: TableSpec, rows: DataFrame,
                    max_errors: int, starttime: datetime) -> tuple[int, int]:
    """Check and load one dimension table. Rows with a null required column
    or an over-long text are rejected and logged; if more than ``max_errors``
    are rejected the table loads nothing. Logged rows carry their place in the
    table, from 0. Returns (loaded, rejected)."""
    name = WAREHOUSE_NAMES[spec.name]
    placed = assign_identity(rows.select(*spec.names), base=-1, column="_pos")
    checked = with_problems(placed, spec)
    stage = f"{spark.sql(f'DESCRIBE DATABASE EXTENDED `{database}`').where(F.col('info_name') == 'Location').first()['info_value']}/_checked/{uuid.uuid4().hex}"
    checked.write.parquet(stage)
    c = spark.read.parquet(stage)
    rejected = c.where(F.size("_problems") > 0)
    n_rejected = rejected.count()
    good = c.where(F.size("_problems") == 0).drop("_problems", "_pos")
    if n_rejected > max_errors:
        good = good.limit(0)
    truncate_reload(spark, f"`{database}`.`{name}`", good)
    errors = rejected.select(
        ntz_literal(starttime).alias("starttime"), F.lit(name).alias("table_name"),
        F.lit(spec.name).alias("file"), F.col("_pos").alias("pos"),
        F.to_json(F.struct(*spec.names)).alias("record"), F.col("_problems").alias("problems"),
    )
    errors.write.insertInto(f"`{database}`.`load_error`")
    loaded = spark.table(f"`{database}`.`{name}`").count()
    return loaded, n_rejected


def load_csv_folder(spark: SparkSession, database: str, spec: TableSpec, path: str, starttime: datetime) -> None:
    """Replace one star table with the good rows of the CSV files under
    ``path``, and log every other row with its bad fields, however many."""
    stage = new_work_folder(spark, "checked-csv")
    checked_csv_rows(spark, path, spec).write.parquet(stage)
    checked = spark.read.parquet(stage)
    good = typed_csv_rows(checked.where(F.size("problems") == 0), spec)
    for name in spec.generated:
        good = assign_identity(good, column=name)
    truncate_reload(spark, f"`{database}`.`{WAREHOUSE_NAMES[spec.name]}`", good)
    csv_load_errors(checked, spec, ntz_literal(starttime)).write.insertInto(f"`{database}`.`load_error`")


def seed_star_load(spark: SparkSession, folder: str, max_errors: int = 0, database: str | None = None,
                   location: str | None = None) -> DataFrame:
    """Create the warehouse and load the five star tables from ``folder``,
    with null and length checks. Returns (table_name, loaded_rows,
    rejected_rows) per source table."""
    database = database or f"star_{uuid.uuid4().hex[:8]}"
    location = location or new_work_folder(spark, "warehouse")
    create_star_schema(spark, database, location)
    start = load_time()
    results = []
    for spec in STAR_TABLES:
        loaded, rejected = load_star_table(spark, database, spec, read_table(spark, folder, spec.name),
                                           max_errors, start)
        results.append((spec.name, loaded, rejected))
    return spark.createDataFrame(results, "table_name string, loaded_rows bigint, rejected_rows bigint")


def star_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every loaded star table and of the detail report."""
    star = load_star(spark, folder)
    reading = read_table(spark, folder, "reading")
    return row_counts({
        "sensor_device": star.device, "sensor_site": star.site, "service_event": star.event,
        "maker": star.maker, "sensor_link": star.link, "reading": reading,
        "sensor_msg_detail": reports.installed_readings_rows(star, reading, with_maker=True),
    })


def view_registration(spark: SparkSession, folder: str, as_of: datetime | None = None) -> DataFrame:
    """Register the five report views and count a full scan of each by name."""
    star = load_star(spark, folder)
    reading = read_table(spark, folder, "reading")
    register_views(spark, star, reading, as_of or default_as_of(reading))
    return row_counts({name: spark.table(name) for name in VIEW_NAMES}).withColumnRenamed("relation", "view_name")


def truncate_reload_job(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Reload a reading table twice from the stored readings; the second run
    leaves exactly the same contents."""
    database = database or f"reload_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{new_work_folder(spark, 'warehouse')}'")
    table = f"`{database}`.`message`"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({READING.ddl()}) USING parquet")
    source = read_table(spark, folder, "reading")
    truncate_reload(spark, table, source)
    truncate_reload(spark, table, source)
    return spark.table(table)


def write_clustered_readings(spark: SparkSession, folder: str, key: str = "ts",
                             target: str | None = None) -> DataFrame:
    """Rewrite the readings sorted on ``key`` and report the file layout."""
    target = target or new_work_folder(spark, "clustered")
    write_clustered(read_table(spark, folder, "reading"), target, key)
    return file_layout(spark, target, key)


def upsert_readings(spark: SparkSession, table_path: str, updates: DataFrame) -> DataFrame:
    """Merge readings keyed by (guid, ts). Of all rows of a key, stored and
    new, the one with the largest id stays, so applying updates again, or late,
    changes nothing. Only the days (UTC, of ts) that the updates touch are read
    and rewritten. Returns the merged table."""
    rows = updates.select("id", "guid", "ts", "temp", "created")
    table = RangeTable(spark, table_path, f"{READING.ddl()}, day_number int", "day_number")
    days = [row[0] for row in rows.select(day_number("ts")).distinct().collect()]
    table.merge(days, lambda stored: _latest_per_key(stored.select(*rows.columns).union(rows)))
    return table.rows().select(*rows.columns)


def _latest_per_key(df: DataFrame) -> DataFrame:
    """The row with the largest id per (guid, ts), and its day_number. Rows move
    once: dealt out in the order of day, guid and ts, they are next to the other
    rows of their key and also lie as the days are stored. A busy guid spreads
    over its many ts values."""
    keys = ["day_number", "guid", "ts"]
    placed = df.withColumn("day_number", day_number("ts")).repartitionByRange(*keys)
    best = F.max_by(F.struct("id", "temp", "created"), "id")
    return placed.groupBy(*keys).agg(best.alias("b")).select("b.id", "guid", "ts", "b.temp", "b.created", "day_number")


def reading_upsert_merge(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Apply the stored readings as upserts twice; the second run is a no-op."""
    target = target or new_work_folder(spark, "upsert")
    updates = read_table(spark, folder, "reading")
    upsert_readings(spark, target, updates)
    return upsert_readings(spark, target, updates).select("id", "guid", "ts", "temp", "created")


STAR_ROW_COUNTS_SQL = """
SELECT 'sensor_device' AS relation, count(*) AS row_count FROM sensor_device
UNION ALL SELECT 'sensor_site', count(*) FROM sensor_site
UNION ALL SELECT 'service_event', count(*) FROM service_event
UNION ALL SELECT 'maker', count(*) FROM maker
UNION ALL SELECT 'sensor_link', count(*) FROM sensor_link
UNION ALL SELECT 'reading', count(*) FROM reading
UNION ALL SELECT 'sensor_msg_detail', count(*)
  FROM sensor_link l JOIN sensor_device d ON l.sensor_id = d.id JOIN service_event e ON l.history_id = e.id
  JOIN sensor_site s ON l.location_id = s.id JOIN maker m ON l.manufacturer_id = m.id
  JOIN reading r ON r.guid = l.message_guid
  WHERE d.active AND e.action = 'INSTALLED'
"""

TRUNCATE_RELOAD_SQL = "SELECT id, guid, ts, temp, created FROM reading"

READING_UPSERT_MERGE_SQL = """
SELECT max(id) AS id, guid, ts, arg_max_null(temp, id) AS temp, arg_max_null(created, id) AS created
FROM reading GROUP BY guid, ts
"""

SEED_STAR_LOAD_SQL = """
WITH c AS (
  SELECT 'sensor_device' AS table_name,
         count(*) FILTER (WHERE NOT (id IS NULL OR guid IS NULL OR mac IS NULL OR sku IS NULL OR upc IS NULL
             OR strlen(guid) > 36 OR strlen(mac) > 18 OR strlen(sku) > 18 OR strlen(upc) > 12
             OR coalesce(strlen(notes), 0) > 256)) AS ok, count(*) AS n FROM sensor_device
  UNION ALL
  SELECT 'sensor_site', count(*) FILTER (WHERE NOT (id IS NULL OR long IS NULL OR lat IS NULL
             OR coalesce(strlen(description), 0) > 256)), count(*) FROM sensor_site
  UNION ALL
  SELECT 'service_event', count(*) FILTER (WHERE NOT (id IS NULL OR serviced IS NULL OR action IS NULL
             OR technician_id IS NULL OR strlen(action) > 20 OR coalesce(strlen(notes), 0) > 256)), count(*)
  FROM service_event
  UNION ALL
  SELECT 'maker', count(*) FILTER (WHERE NOT (id IS NULL OR name IS NULL OR website IS NULL OR strlen(name) > 100
             OR strlen(website) > 100 OR coalesce(strlen(notes), 0) > 256)), count(*) FROM maker
  UNION ALL
  SELECT 'sensor_link', count(*) FILTER (WHERE NOT (id IS NULL OR sensor_id IS NULL OR manufacturer_id IS NULL
             OR location_id IS NULL OR history_id IS NULL OR message_guid IS NULL OR strlen(message_guid) > 36)),
         count(*) FROM sensor_link)
SELECT table_name, CASE WHEN n - ok > 0 THEN 0 ELSE ok END AS loaded_rows, n - ok AS rejected_rows FROM c
"""

VIEW_REGISTRATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS view_name, (SELECT count(*) FROM ({sql}) AS v) AS row_count"
    for name, sql in (
        ("sensor_msg_detail", reports.SENSOR_MSG_DETAIL_SQL),
        ("sensor_msg_count", reports.SENSOR_MSG_COUNT_SQL),
        ("sensor_avg_temp", reports.SENSOR_AVG_TEMP_SQL),
        ("sensor_avg_temp_current", reports.SENSOR_AVG_TEMP_CURRENT_SQL),
        ("message_latency", reports.MESSAGE_LATENCY_SQL),
    )
)
