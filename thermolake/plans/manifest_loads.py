"""Deliveries by manifest: stage files, load what the manifests list, log both
steps under one batch id, and later load what no manifest brought in.

Each load is published as a whole (``load_store.py``): its readings, its load
errors, its log rows and the list of files it loaded. That list is what a rerun
checks, so no file is loaded twice, whichever job loaded it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.functions.time import ntz_literal
from thermolake.operators.identity import assign_identity
from thermolake.operators.records import file_contents, load_errors_of, parse_files, typed_bodies
from thermolake.plans.ingest import load_time, loadable_files
from thermolake.plans.load_store import LoadStore
from thermolake.session import new_work_folder, setting
from thermolake.sources.staged_json import (
    MANIFEST_DIR,
    OPEN_COST,
    batch_id_of,
    manifest_entries,
    path_in_bucket,
    read_manifests,
    read_paths,
    relative_path,
    write_gzip_files,
    write_manifests,
)
from thermolake.tables import DELIVERY_ENTRY_DDL, LOADING, STAGING, read_table

READING_DDL = "id bigint, guid string, ts bigint, temp decimal(5,2), created timestamp_ntz, file string"
LOADED_FILE_DDL = "file string, reason string"
LOG_DDL = f"{DELIVERY_ENTRY_DDL}, files bigint"

FAILED, UNLISTED, LISTED = "failed", "unlisted", "listed"


def _log(rows: DataFrame, stage: str, at: F.Column) -> DataFrame:
    """Delivery-log rows of (file, records, rejected, status, files). A batch's
    number follows from its file's path, with or without the bucket's name."""
    whole = [F.col(name).cast("bigint").alias(name) for name in ("records", "rejected")]
    return rows.select(at.alias("logged_at"), F.lit(stage).alias("stage"), batch_id_of(path_in_bucket(F.col("file"))).alias("batch_id"), "file", *whole, "status", F.col("files").cast("bigint"))


def _stored(spark: SparkSession, work: str) -> Callable[[str, DataFrame], DataFrame]:
    """Writes intermediate rows once and reads them back."""

    def keep(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{work}/{name}")

    return keep


def _reading_rows(accepted: DataFrame, last_id: int, at: F.Column) -> DataFrame:
    """Stored accepted records with ids after ``last_id`` and the load time."""
    return assign_identity(accepted, last_id).select("id", "guid", "ts", "temp", at.alias("created"), "file")


def stage_with_manifests(store: LoadStore, wire: DataFrame, manifests: DataFrame, root: str) -> None:
    """Write each pushed file and each manifest under ``root``, and log one
    staged batch per manifest: its files that exist, and their records."""
    spark = wire.sparkSession

    def build(last_id: int, work: str) -> dict[str, DataFrame]:
        keep = _stored(spark, work)
        contents = keep("contents", file_contents(wire).withColumnRenamed("file", "path"))
        write_gzip_files(contents, root, f"{work}/written")
        write_manifests(manifests.withColumn("manifest", path_in_bucket(F.col("manifest"))), root, f"{work}/manifests")
        listed = manifest_entries(manifests).join(contents.select("path", "pushed"), "path", "left")
        batches = listed.groupBy(F.col("manifest").alias("file")).agg(F.count("pushed").alias("files"), F.coalesce(F.sum("pushed"), F.lit(0)).alias("records"))
        empty = manifests.select(F.col("manifest").alias("file")).distinct().join(batches, "file", "left").fillna(0)
        return {"delivery_log": _log(empty.withColumns({"rejected": F.lit(0), "status": F.lit("ok")}), STAGING, ntz_literal(load_time()))}

    store.publish(build)


def load_by_manifests(store: LoadStore, root: str, folder: str = f"staged/{MANIFEST_DIR}") -> None:
    """Load the manifests under ``root`` that have not been loaded yet. Only the
    files that they list are read. A manifest without one of its mandatory files
    loads nothing, is logged as failed and is tried again by the next run."""
    spark = store.spark

    def build(last_id: int, work: str) -> dict[str, DataFrame]:
        keep, at = _stored(spark, work), ntz_literal(load_time())
        done = store.table("delivery_log", LOG_DDL).where((F.col("stage") == LOADING) & (F.col("status") == "ok")).select(F.col("file").alias("manifest"))
        found = read_manifests(spark, f"{root.rstrip('/')}/{folder}").withColumn("manifest", relative_path(F.col("manifest"), root))
        with setting(spark, *OPEN_COST):
            manifests = keep("manifests", found.join(done, "manifest", "left_anti"))
        files = keep("files", read_paths(manifest_entries(manifests).select("path").distinct(), root)).where("found")
        pairs, failures = (keep(name, rows) for name, rows in zip(("pairs", "failures"), loadable_files(manifests, files.select(F.col("file").alias("staged")))))
        wanted = files.join(pairs.select("file").distinct(), "file", "left_semi")
        parsed = keep("parsed", parse_files(wanted.select("file", "content")))

        accepted = keep("accepted", pairs.join(parsed.where("accepted"), "file").select("file", "guid", "ts", "temp"))
        counts = parsed.groupBy("file").agg(F.count_if("accepted").alias("records"), F.count_if(~F.col("accepted")).alias("rejected"))
        batches = pairs.join(counts, "file", "left").groupBy("manifest").agg(F.sum("records").alias("records"), F.sum("rejected").alias("rejected"), F.count("*").alias("files"))
        status = F.when(F.col("failed"), F.lit("failed")).otherwise(F.lit("ok")).alias("status")
        failed = failures.select(F.col("file").alias("manifest"), F.lit(True).alias("failed"))
        outcome = manifests.select("manifest").distinct().join(batches, "manifest", "left").join(failed, "manifest", "left")
        outcome = outcome.select(F.col("manifest").alias("file"), status, *(F.coalesce(name, F.lit(0)).alias(name) for name in ("records", "rejected", "files")))
        missing = failures.select(at.alias("starttime"), F.lit("reading").alias("table_name"), "file", F.lit(0).cast("bigint").alias("pos"), F.lit(None).cast("string").alias("record"), "problems")
        return {
            "load_error": load_errors_of(parsed, at).unionByName(missing),
            "delivery_log": _log(outcome, LOADING, at),
            "loaded_file": pairs.select("file", F.lit(LISTED).alias("reason")).distinct(),
            "reading": _reading_rows(accepted, last_id, at),
        }

    store.publish(build)


def recover_files(store: LoadStore, wire: DataFrame, manifests: DataFrame) -> None:
    """Load the pushed files that no successful manifest lists and that no
    earlier load of this store has loaded."""
    spark = wire.sparkSession

    def build(last_id: int, work: str) -> dict[str, DataFrame]:
        keep, at = _stored(spark, work), ntz_literal(load_time())
        files = wire.select("file").distinct()
        loaded = loadable_files(manifests, files.withColumnRenamed("file", "staged"))[0].select("file")
        loaded = loaded.union(store.table("loaded_file", LOADED_FILE_DDL).select("file"))
        listed = manifest_entries(manifests).select(F.col("path").alias("file"), F.lit(FAILED).alias("reason")).distinct()
        left = files.join(loaded, "file", "left_anti").join(listed, "file", "left")
        left = keep("files", left.select("file", F.coalesce("reason", F.lit(UNLISTED)).alias("reason")))
        typed = keep("typed", typed_bodies(wire.join(left, "file", "left_semi")))
        counts = typed.groupBy("file").agg(F.count_if("accepted").alias("records"), F.count_if(~F.col("accepted")).alias("rejected"))
        return {
            "load_error": load_errors_of(typed.withColumnsRenamed({"pos": "ordinal", "body": "record"}), at),
            "delivery_log": _log(counts.withColumns({"status": F.lit("ok"), "files": F.lit(1)}), LOADING, at),
            "loaded_file": left,
            "reading": _reading_rows(typed.where("accepted").select("file", "guid", "ts", "temp"), last_id, at),
        }

    store.publish(build)


# Jobs


def manifest_delivery_run(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stage the pushed records with their manifests under ``work``, load them,
    and return one row per manifest from the delivery log. Run again with the
    same ``work``, it loads only manifests that failed before."""
    work = (work or new_work_folder(spark, "delivery")).rstrip("/")
    store = LoadStore(spark, f"{work}/warehouse")
    stage_with_manifests(store, read_table(spark, folder, "wire_record"), read_table(spark, folder, "stage_manifest"), f"{work}/in")
    load_by_manifests(store, f"{work}/in")
    return delivered_batches(store)


def delivered_batches(store: LoadStore) -> DataFrame:
    """One row per manifest: when it was first staged and last loaded, its
    files and records, and what the last load accepted."""
    log = store.table("delivery_log", LOG_DDL)
    staged = log.where(F.col("stage") == STAGING).groupBy("batch_id", F.col("file").alias("manifest")).agg(
        F.min("logged_at").alias("staged_at"), F.max_by(F.struct("files", "records"), "logged_at").alias("staged")
    )
    loaded = log.where(F.col("stage") == LOADING).groupBy("batch_id").agg(F.max(F.struct("logged_at", "status", F.col("records").alias("accepted"))).alias("loaded"))
    return staged.join(loaded, "batch_id").select(
        "manifest", "batch_id", "staged.files", "staged.records", "loaded.accepted", "loaded.status", "staged_at", F.col("loaded.logged_at").alias("loaded_at")
    )


def recover_unloaded_files(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load what the manifest loads left out into ``warehouse`` and return all
    readings recovered there so far, with the reason why they were left out:
    a failed manifest lists their file, or none does."""
    store = LoadStore(spark, warehouse or new_work_folder(spark, "warehouse"))
    recover_files(store, read_table(spark, folder, "wire_record"), read_table(spark, folder, "stage_manifest"))
    recovered = store.table("loaded_file", LOADED_FILE_DDL).where(F.col("reason") != LISTED)
    return store.table("reading", READING_DDL).join(recovered, "file").select("file", "reason", "guid", "ts", "temp")
