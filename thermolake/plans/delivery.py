"""Reports on the delivery log kept by the staging and loading stages.

Each delivery batch writes a ``staging`` row when its file is staged and a
``loading`` row when the warehouse load finishes. Status and stage text is
compared after stripping blanks and lower-casing.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.functions.text import norm_lower
from thermolake.functions.time import ntz_literal
from thermolake.plans.common import latest_time
from thermolake.session import new_work_folder
from thermolake.tables import read_table

RETENTION = timedelta(days=7)


def delivery_daily_summary_of(log: DataFrame) -> DataFrame:
    """Files, records, rejections and failures per UTC day and stage."""
    status = norm_lower("status")
    return log.groupBy(F.to_date("logged_at").alias("day"), "stage").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("file").alias("files"),
        F.sum("records").alias("records"),
        F.sum("rejected").alias("rejected"),
        F.count_if(status == F.lit("failed")).alias("failed"),
        F.count_if(status == F.lit("retry")).alias("retried"),
    )


def delivery_batch_lag_of(log: DataFrame) -> DataFrame:
    """When each batch was staged and loaded, the lag, and the load outcome."""
    stage = norm_lower("stage")
    loading = stage == F.lit("loading")
    g = log.groupBy("batch_id").agg(
        F.min(F.when(stage == F.lit("staging"), F.col("logged_at"))).alias("staged_at"),
        F.max(F.when(loading, F.col("logged_at"))).alias("loaded_at"),
        F.max("records").alias("records"),
        F.coalesce(F.sum(F.when(loading, F.col("rejected"))), F.lit(0)).alias("rejected"),
        # Latest loading row wins; on equal times the largest status text.
        F.max(F.when(loading, F.struct(F.col("logged_at"), norm_lower("status").alias("s")))).alias("last"),
    )
    return g.select(
        "batch_id",
        "staged_at",
        "loaded_at",
        F.timestamp_diff("SECOND", "staged_at", "loaded_at").alias("lag_seconds"),
        "records",
        F.col("rejected").cast("bigint").alias("rejected"),
        F.col("last.s").alias("load_status"),
    )


def delivery_lag_percentiles_of(log: DataFrame) -> DataFrame:
    """Per UTC day of staging: the batches that were staged and loaded, and the
    median, 95th and 99th percentile of the seconds between the two, each one of
    the day's lags and off by at most one in 10,000 ranks."""
    lags = delivery_batch_lag_of(log).where("lag_seconds IS NOT NULL")
    shares = F.percentile_approx("lag_seconds", [0.5, 0.95, 0.99], 10_000)
    days = lags.groupBy(F.to_date("staged_at").alias("day")).agg(F.count("*").alias("batches"), shares.alias("p"))
    return days.select("day", "batches", *(F.col("p")[k].alias(name) for k, name in enumerate(("p50", "p95", "p99"))))


def retained(log: DataFrame, as_of: datetime, keep: timedelta = RETENTION) -> DataFrame:
    """Rows logged within ``keep`` before ``as_of``, both ends included."""
    return log.where(
        (F.col("logged_at") >= ntz_literal(as_of - keep)) & (F.col("logged_at") <= ntz_literal(as_of))
    )


def delivery_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_daily_summary_of(read_table(spark, folder, "delivery_entry"))


def delivery_batch_lag(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_batch_lag_of(read_table(spark, folder, "delivery_entry"))


def delivery_lag_percentiles_daily(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_lag_percentiles_of(read_table(spark, folder, "delivery_entry"))


def delivery_log_retention(spark: SparkSession, folder: str, as_of: datetime | None = None,
                           target: str | None = None) -> DataFrame:
    """Rewrite the delivery log keeping seven days before ``as_of`` (default:
    the latest logged entry), and return the rewritten table.

    The log is rewritten into ``target`` (default: a new folder under the
    checkpoint root), never in place over its own input.
    """
    log = read_table(spark, folder, "delivery_entry")
    as_of = as_of or latest_time(log, "logged_at")
    target = target or new_work_folder(spark, "delivery_log")
    retained(log, as_of).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


DELIVERY_DAILY_SUMMARY_SQL = """
SELECT CAST(logged_at AS DATE) AS day, stage, count(*) AS entries, count(DISTINCT file) AS files,
       sum(records) AS records, sum(rejected) AS rejected,
       count(*) FILTER (WHERE lower(trim(status, ' \t')) = 'failed') AS failed,
       count(*) FILTER (WHERE lower(trim(status, ' \t')) = 'retry') AS retried
FROM delivery_entry GROUP BY day, stage
"""

DELIVERY_BATCH_LAG_SQL = """
WITH g AS (
  SELECT batch_id,
         min(logged_at) FILTER (WHERE lower(trim(stage, ' \t')) = 'staging') AS staged_at,
         max(logged_at) FILTER (WHERE lower(trim(stage, ' \t')) = 'loading') AS loaded_at,
         max(records) AS records,
         coalesce(sum(rejected) FILTER (WHERE lower(trim(stage, ' \t')) = 'loading'), 0) AS rejected,
         max({'t': logged_at, 's': lower(trim(status, ' \t'))})
           FILTER (WHERE lower(trim(stage, ' \t')) = 'loading') AS last
  FROM delivery_entry GROUP BY batch_id)
SELECT batch_id, staged_at, loaded_at,
       (epoch_us(loaded_at) - epoch_us(staged_at)) // 1000000 AS lag_seconds,
       records, CAST(rejected AS BIGINT) AS rejected, last.s AS load_status
FROM g
"""

DELIVERY_LOG_RETENTION_SQL = """
SELECT * FROM delivery_entry
WHERE logged_at >= (SELECT max(logged_at) FROM delivery_entry) - INTERVAL 168 HOURS
  AND logged_at <= (SELECT max(logged_at) FROM delivery_entry)
"""
