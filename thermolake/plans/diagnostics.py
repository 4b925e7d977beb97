"""Troubleshooting queries over the load-error log and the connection log.

Both logs are ordinary tables: load errors are written by the loaders in this
package, and the connection log is whatever the warehouse front end records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.tables import read_table

# Address prefix of the delivery service's loaders, matched as plain text.
DELIVERY_HOST_PREFIX = "::ffff:198.51.100."

DISCONNECT = "disconnecting session"
CONNECT = "initiating session"


def recent_load_errors_of(errors: DataFrame, k: int = 10) -> DataFrame:
    """The k newest load errors, ties broken by file then position."""
    return errors.orderBy(F.desc("starttime"), "file", "pos").limit(k)


def load_error_detail_of(errors: DataFrame) -> DataFrame:
    """One row per bad field of each logged error; empty lists give no row."""
    return errors.select("starttime", "table_name", "file", "pos", F.inline("problems"))


def load_errors_by_reason_of(errors: DataFrame) -> DataFrame:
    """Problems per (table, column, reason), with the loads that hit them."""
    detail = load_error_detail_of(errors)
    return detail.groupBy("table_name", "column_name", "reason").agg(
        F.count(F.lit(1)).alias("problems"),
        F.count_distinct("starttime", "file").alias("loads"),
        F.min("starttime").alias("first_seen"),
        F.max("starttime").alias("last_seen"),
    )


def load_errors_per_file_of(errors: DataFrame) -> DataFrame:
    """Error rows, failed loads and distinct positions per (table, file)."""
    return errors.groupBy("table_name", "file").agg(
        F.count(F.lit(1)).alias("error_rows"),
        F.count_distinct("starttime").alias("loads"),
        F.count_distinct("pos").alias("positions"),
        F.max("starttime").alias("last_error"),
        F.count_if(F.col("record").isNull()).alias("no_record"),
    )


def distinct_remote_hosts_of(log: DataFrame) -> DataFrame:
    """Distinct client hosts, descending in binary text order."""
    return log.select("remotehost").distinct().orderBy(F.desc("remotehost"))


def connections_by_prefix_of(log: DataFrame, prefix: str = DELIVERY_HOST_PREFIX) -> DataFrame:
    """Connections whose host starts with ``prefix`` (plain, case-sensitive
    text; pushed to the scan), newest first."""
    return log.where(F.col("remotehost").startswith(prefix)).orderBy(F.desc("recordtime"))


def connections_per_host_daily_of(log: DataFrame) -> DataFrame:
    """Events, sessions, disconnects, connected time and users per host and
    UTC day."""
    is_disconnect = F.col("event") == F.lit(DISCONNECT)
    return log.groupBy("remotehost", F.to_date("recordtime").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event") == F.lit(CONNECT)).alias("sessions"),
        F.count_if(is_disconnect).alias("disconnects"),
        (
            F.coalesce(F.sum(F.when(is_disconnect, F.col("duration"))), F.lit(0)).cast("double")
            / F.lit(1_000_000.0)
        ).alias("connected_seconds"),
        F.count_distinct("username").alias("users"),
    )


def recent_load_errors(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return recent_load_errors_of(read_table(spark, folder, "load_error"), k)


def load_error_detail(spark: SparkSession, folder: str) -> DataFrame:
    return load_error_detail_of(read_table(spark, folder, "load_error"))


def load_errors_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    return load_errors_by_reason_of(read_table(spark, folder, "load_error"))


def load_errors_per_file(spark: SparkSession, folder: str) -> DataFrame:
    return load_errors_per_file_of(read_table(spark, folder, "load_error"))


def connection_log_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The whole connection log, as stored."""
    return read_table(spark, folder, "connection_entry")


def distinct_remote_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_remote_hosts_of(read_table(spark, folder, "connection_entry"))


def connections_by_prefix(spark: SparkSession, folder: str,
                          prefix: str = DELIVERY_HOST_PREFIX) -> DataFrame:
    return connections_by_prefix_of(read_table(spark, folder, "connection_entry"), prefix)


def connections_per_host_daily(spark: SparkSession, folder: str) -> DataFrame:
    return connections_per_host_daily_of(read_table(spark, folder, "connection_entry"))


# Reference SQL (DuckDB dialect) over the stored tables.

RECENT_LOAD_ERRORS_SQL = """
SELECT * FROM load_error ORDER BY starttime DESC, file, pos LIMIT 10
"""

LOAD_ERROR_DETAIL_SQL = """
SELECT starttime, table_name, file, pos, p.column_name, p.raw_value, p.reason
FROM (SELECT *, unnest(problems) AS p FROM load_error)
"""

LOAD_ERRORS_BY_REASON_SQL = """
SELECT table_name, p.column_name, p.reason, count(*) AS problems,
       count(DISTINCT (starttime, file)) AS loads, min(starttime) AS first_seen, max(starttime) AS last_seen
FROM (SELECT *, unnest(problems) AS p FROM load_error)
GROUP BY table_name, p.column_name, p.reason
"""

LOAD_ERRORS_PER_FILE_SQL = """
SELECT table_name, file, count(*) AS error_rows, count(DISTINCT starttime) AS loads,
       count(DISTINCT pos) AS positions, max(starttime) AS last_error,
       count(*) FILTER (WHERE record IS NULL) AS no_record
FROM load_error GROUP BY table_name, file
"""

CONNECTION_LOG_SCAN_SQL = "SELECT * FROM connection_entry"

DISTINCT_REMOTE_HOSTS_SQL = """
SELECT DISTINCT remotehost FROM connection_entry ORDER BY remotehost DESC
"""

CONNECTIONS_BY_PREFIX_SQL = """
SELECT * FROM connection_entry WHERE starts_with(remotehost, '::ffff:198.51.100.')
ORDER BY recordtime DESC
"""

CONNECTIONS_PER_HOST_DAILY_SQL = """
SELECT remotehost, CAST(recordtime AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE event = 'initiating session') AS sessions,
       count(*) FILTER (WHERE event = 'disconnecting session') AS disconnects,
       CAST(coalesce(sum(duration) FILTER (WHERE event = 'disconnecting session'), 0) AS DOUBLE) / 1000000.0
         AS connected_seconds,
       count(DISTINCT username) AS users
FROM connection_entry GROUP BY remotehost, day
"""
