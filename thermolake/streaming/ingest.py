"""Continuous ingest of staged message files into the reading table.

The stream watches a staging prefix for new gzip files (each file is read
whole, as gzip cannot be split) and loads every micro-batch the way the batch
ingest loads a set of files: split and type the records, append accepted
rows with ids and load time to the reading table, rejected records and
leftover text to the load-error log, and one delivery-log row per file.

Every output of a batch goes to a ``batch=<id>`` folder written in overwrite
mode, so a batch that is replayed after a stop replaces its own output. Ids
come from a ledger with one row per batch, written before the rows it numbers,
so no later batch can give an id again. A file that is not readable gzip data
is logged as failed with a load error while the rest of its batch loads.

A batch that fails as a whole leaves no rows: it is emptied, logged as failed,
and its files wait for the next run, which loads them first. If even that
cannot be written, the stream stops and its next start replays the batch.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.functions.time import ntz_literal
from thermolake.operators.identity import assign_identity
from thermolake.operators.records import load_errors_of, parse_files
from thermolake.plans.ingest import load_time
from thermolake.session import path_exists, setting
from thermolake.sources.staged_json import batch_id_of, read_listed_files, stream_staged_files
from thermolake.streaming.sinks import run_to_end
from thermolake.tables import DELIVERY_ENTRY_DDL, LOADING

LOG = logging.getLogger(__name__)
UNREADABLE = "File is not readable gzip data"

READING_ROWS = "id bigint, guid string, ts bigint, temp decimal(5,2), created timestamp_ntz, file string"
LEDGER = "first_id bigint, last_id bigint"
WAITING = "file string"

# Spark lists the files of each batch again, by default in a task per file.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _batch_folder(warehouse: str, table: str, batch_id: int) -> str:
    return f"{warehouse}/{table}/batch={batch_id}"


def _write(rows: DataFrame, warehouse: str, table: str, batch_id: int) -> DataFrame:
    """Replace the part of ``table`` that belongs to the batch, and read it back."""
    path = _batch_folder(warehouse, table, batch_id)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _table(spark: SparkSession, warehouse: str, table: str, columns: str) -> DataFrame:
    """All batches of a table so far, with the number of each row's batch."""
    columns += ", batch bigint"
    if not path_exists(spark, f"{warehouse}/{table}"):
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(f"{warehouse}/{table}")


def id_base(spark: SparkSession, warehouse: str, before: int | None = None, base: int = 0) -> int:
    """The largest id given out so far, or ``base`` if there is none; with
    ``before``, by the batches before that one."""
    ledger = _table(spark, warehouse, "_ids", LEDGER)
    if before is not None:
        ledger = ledger.where(F.col("batch") < before)
    last = ledger.agg(F.max("last_id").alias("last")).first()["last"]
    return base if last is None else max(base, int(last))


def load_batch(spark: SparkSession, files: DataFrame, batch_id: int, warehouse: str, start: int) -> None:
    """Load one batch of staged files (file, content) into ``warehouse``, with
    ids after ``start``. The reading rows come last, when all else is there."""
    loaded_at = load_time()
    contents = _write(files.select("file", "content"), warehouse, "_contents", batch_id)
    parsed = _write(parse_files(contents.where(F.col("content").isNotNull())), warehouse, "_parsed", batch_id)
    unreadable = contents.where(F.col("content").isNull()).select("file")

    accepted = parsed.where(F.col("accepted")).select("file", "guid", "ts", "temp")
    _write(spark.createDataFrame([(start, start + accepted.count())], LEDGER), warehouse, "_ids", batch_id)
    unreadable_errors = unreadable.select(
        ntz_literal(loaded_at).alias("starttime"), F.lit("reading").alias("table_name"), "file",
        F.lit(0).cast("bigint").alias("pos"), F.lit(None).cast("string").alias("record"),
        F.array(F.struct(F.lit("").alias("column_name"), F.lit(None).cast("string").alias("raw_value"),
                         F.lit(UNREADABLE).alias("reason"))).alias("problems"),
    )
    errors = load_errors_of(parsed, ntz_literal(loaded_at)).unionByName(unreadable_errors)
    _write(errors, warehouse, "load_error", batch_id)

    per_file = parsed.groupBy("file").agg(
        F.count_if(F.col("accepted")).alias("records"),
        F.count_if(~F.col("accepted")).alias("rejected"),
    ).withColumn("status", F.lit("ok"))
    failed = unreadable.select("file", F.lit(0).alias("records"), F.lit(0).alias("rejected"),
                               F.lit("failed").alias("status"))
    _write(_log_rows(per_file.unionByName(failed), loaded_at), warehouse, "delivery_log", batch_id)

    rows = assign_identity(accepted, start).select(
        "id", "guid", "ts", "temp", ntz_literal(loaded_at).alias("created"), "file"
    )
    _write(rows, warehouse, "reading", batch_id)
    if path_exists(spark, _batch_folder(warehouse, "_waiting", batch_id)):
        _write(spark.createDataFrame([], WAITING), warehouse, "_waiting", batch_id)


def _log_rows(files: DataFrame, logged_at: datetime) -> DataFrame:
    """Delivery-log rows of the loading stage for (file, records, rejected, status)."""
    return files.select(
        ntz_literal(logged_at).alias("logged_at"), F.lit(LOADING).alias("stage"),
        batch_id_of(F.col("file")).alias("batch_id"), "file",
        F.col("records").cast("bigint").alias("records"), F.col("rejected").cast("bigint").alias("rejected"),
        "status",
    )


def set_aside(spark: SparkSession, files: DataFrame, batch_id: int, warehouse: str, error: Exception) -> None:
    """Record a batch that could not be loaded: its files wait for the next
    run, none of its rows show, and the log names each file as failed."""
    LOG.error("loading batch %s failed: %s", batch_id, error)
    names = _write(files.select("file").distinct(), warehouse, "_waiting", batch_id)
    _write(spark.createDataFrame([], READING_ROWS), warehouse, "reading", batch_id)
    outcome = names.select("file", F.lit(0).alias("records"), F.lit(0).alias("rejected"), F.lit("failed").alias("status"))
    _write(_log_rows(outcome, load_time()), warehouse, "delivery_log", batch_id)


def load_waiting(spark: SparkSession, prefix: str, warehouse: str, base: int = 0) -> None:
    """Load the files of batches that failed before, each under its old batch
    number and with new ids. A batch that fails again keeps waiting."""
    waiting = _table(spark, warehouse, "_waiting", WAITING)
    for row in waiting.select("batch").distinct().orderBy("batch").collect():
        names = [r["file"] for r in waiting.where(F.col("batch") == row["batch"]).select("file").collect()]
        try:
            files = read_listed_files(spark, prefix, names)
            load_batch(spark, files, row["batch"], warehouse, id_base(spark, warehouse, base=base))
        except Exception as error:
            set_aside(spark, spark.createDataFrame([(n,) for n in names], WAITING), row["batch"], warehouse, error)


def stream_ingest(spark: SparkSession, prefix: str, warehouse: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, base: int = 0) -> DataFrame:
    """Load every staged gzip file under ``prefix`` not loaded yet, then stop.

    Calling it again with the same ``checkpoint`` loads only the files that
    arrived since, and those whose batch failed. Returns the reading table as
    loaded so far: file, guid, ts, temp, id, loaded.
    """
    warehouse = warehouse.rstrip("/")
    load_waiting(spark, prefix, warehouse, base)

    def load(files: DataFrame, batch_id: int) -> None:
        try:
            load_batch(spark, files, batch_id, warehouse, id_base(spark, warehouse, batch_id, base))
        except Exception as error:
            set_aside(spark, files, batch_id, warehouse, error)

    stream = stream_staged_files(spark, prefix, max_files_per_trigger)
    with setting(spark, LISTING_TASKS, str(spark.sparkContext.defaultParallelism)):
        run_to_end(stream.writeStream.foreachBatch(load), checkpoint)
    return loaded_readings(spark, warehouse)


def loaded_readings(spark: SparkSession, warehouse: str) -> DataFrame:
    """The reading rows appended so far by the stream."""
    rows = _table(spark, warehouse, "reading", READING_ROWS)
    return rows.select("file", "guid", "ts", "temp", "id", F.col("created").alias("loaded"))


def delivery_log(spark: SparkSession, warehouse: str) -> DataFrame:
    """The delivery-log rows the stream wrote, one per file and batch."""
    return _table(spark, warehouse, "delivery_log", DELIVERY_ENTRY_DDL).drop("batch")
