"""Loading staged messages: split, type, reject, number and append.

The batch ingest reads staged records as pushed (``wire_record``: file, pos,
received, body), assembles each staged file, splits it into records, types
them, appends accepted rows with ids and load time to the reading table and
rejected records to the load-error log. The parse result is written once and
read back, so the two outputs and the id numbering share one pass over the
raw text and survive executor loss.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.functions.time import ntz_literal
from thermolake.operators.defaults import apply_defaults
from thermolake.operators.identity import assign_identity, max_id
from thermolake.operators.records import (
    file_contents,
    load_errors_of,
    parse_files,
    split_records,
    typed_bodies,
)
from thermolake.session import new_work_folder, path_exists
from thermolake.sources.staged_json import manifest_entries, read_manifests, read_paths, read_staged_files
from thermolake.tables import READING, SENSOR_DEVICE, read_table

MANIFEST_MISSING = "Mandatory file in manifest not found"


def load_time() -> datetime:
    """The load's timestamp: now, UTC, zone-less, whole microseconds."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


# --------------------------------------------------------------------------
# Parsing views of the staged records


def split_json_records_of(wire: DataFrame) -> DataFrame:
    """One row per record or leftover text of each staged file."""
    return split_records(file_contents(wire).drop("pushed"))


def enforce_message_schema_of(wire: DataFrame) -> DataFrame:
    """Each distinct body typed on its own, accepted or with its bad columns."""
    return typed_bodies(wire).select(
        "file", "pos", "accepted", "guid", "ts", "temp", "bad_columns"
    )


def staging_load_reconciliation_of(wire: DataFrame) -> DataFrame:
    """Records pushed into each file against records accepted, rejected and
    leftover text found when loading it."""
    contents = file_contents(wire)
    parsed = parse_files(contents.select("file", "content"))
    counts = parsed.groupBy("file").agg(
        F.count_if(F.col("is_record") & F.col("accepted")).alias("accepted"),
        F.count_if(F.col("is_record") & ~F.col("accepted")).alias("rejected"),
        F.count_if(~F.col("is_record")).alias("leftover"),
    )
    j = contents.select("file", "pushed").join(counts, "file", "left")
    return j.select(
        "file", "pushed",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("accepted", "rejected", "leftover")],
    )


def failed_manifests_of(manifests: DataFrame, wire: DataFrame) -> DataFrame:
    """Manifests with a mandatory listed file that was never staged."""
    files = wire.select(F.col("file").alias("staged")).distinct()
    e = manifest_entries(manifests).join(files, F.col("path") == F.col("staged"), "left")
    missing = e.where(F.col("staged").isNull())
    g = missing.groupBy("manifest", "written").agg(
        F.array_sort(F.collect_set(F.when(F.col("mandatory"), F.col("path")))).alias("missing"),
        F.count_distinct(F.when(~F.col("mandatory"), F.col("path"))).alias("optional_missing"),
    )
    return g.where(F.size("missing") > 0)


def unmanifested_files_of(wire: DataFrame, manifests: DataFrame) -> DataFrame:
    """Staged files that no manifest lists."""
    listed = manifest_entries(manifests).select("path").distinct()
    files = wire.groupBy("file").agg(
        F.count_distinct("pos").alias("records"), F.min("received").alias("first_received")
    )
    return files.join(listed, F.col("file") == F.col("path"), "left_anti")


def quarantine_of(wire: DataFrame, starttime: datetime) -> DataFrame:
    """Every record that fails parsing or typing, in the load-error layout."""
    parsed = parse_files(file_contents(wire).select("file", "content"))
    return load_errors_of(parsed, ntz_literal(starttime))


# --------------------------------------------------------------------------
# Appending loads


def append_readings(spark: SparkSession, warehouse: str, parsed: DataFrame, loaded_at: datetime) -> DataFrame:
    """Append the accepted rows of a parsed load to ``warehouse``/reading with
    dense ids after the largest id already used, and its rejected records to
    ``warehouse``/load_error. Returns the appended reading rows."""
    stage = f"{warehouse}/_parsed/{uuid.uuid4().hex}"
    parsed.write.parquet(stage)
    p = spark.read.parquet(stage)
    load_errors_of(p, ntz_literal(loaded_at)).write.mode("append").parquet(f"{warehouse}/load_error")
    existing = read_or_none(spark, f"{warehouse}/reading")
    base = max_id(existing) if existing is not None else 0
    accepted = p.where(F.col("accepted")).select("file", "guid", "ts", "temp")
    numbered = assign_identity(accepted, base)
    rows = apply_defaults(numbered.select("id", "guid", "ts", "temp", "file"), READING, loaded_at)
    rows.write.mode("append").parquet(f"{warehouse}/reading")
    return spark.read.parquet(f"{warehouse}/reading").where(F.col("id") > F.lit(base))


def ingest_wire_records(spark: SparkSession, wire: DataFrame, warehouse: str,
                        loaded_at: datetime | None = None) -> DataFrame:
    """Parse staged records as pushed and append them to the warehouse."""
    contents = file_contents(wire).select("file", "content")
    return append_readings(spark, warehouse, parse_files(contents), loaded_at or load_time())


def loadable_files(manifests: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Given the existing ``files`` (column staged): the (manifest, file) pairs
    to load, and a load error for each manifest that lacks a mandatory file."""
    e = manifest_entries(manifests).join(files, F.col("path") == F.col("staged"), "left")
    missing = F.collect_set(F.when(F.col("mandatory") & F.col("staged").isNull(), F.col("path")))
    status = e.groupBy("manifest").agg(F.array_sort(missing).alias("missing"))
    complete = status.where(F.size("missing") == 0).select("manifest")
    pairs = e.join(complete, "manifest").where(F.col("staged").isNotNull()).select("manifest", F.col("path").alias("file"))
    problems = F.transform(
        "missing",
        lambda p: F.struct(F.lit("").alias("column_name"), p.alias("raw_value"), F.lit(MANIFEST_MISSING).alias("reason")),
    )
    failures = status.where(F.size("missing") > 0).select(F.col("manifest").alias("file"), problems.alias("problems"))
    return pairs, failures


def _rows_of(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    accepted = parse_files(contents).where(F.col("accepted")).select("file", "guid", "ts", "temp")
    return pairs.join(accepted, "file").select("manifest", "file", "guid", "ts", "temp")


def manifest_load_of(manifests: DataFrame, wire: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows loaded per manifest, and one load error per failed manifest.

    Only files listed by manifests whose mandatory files all exist are
    parsed; each such file is parsed once, however many manifests list it.
    """
    pairs, failures = loadable_files(manifests, wire.select(F.col("file").alias("staged")).distinct())
    listed = wire.join(pairs.select("file").distinct(), "file", "left_semi")
    return _rows_of(pairs, file_contents(listed).select("file", "content")), failures


def load_manifest_files(spark: SparkSession, root: str, manifest_folder: str = "staged/manifests") -> tuple[DataFrame, DataFrame]:
    """The same from real files: reads the manifest files under ``root`` and,
    of the staged files, only those that they list. A listed file that is not
    gzip data gives no rows."""
    manifests = read_manifests(spark, f"{root.rstrip('/')}/{manifest_folder}")
    path = new_work_folder(spark, "listed-files")
    read_paths(manifest_entries(manifests).select("path").distinct(), root).write.parquet(path)
    found = spark.read.parquet(path).where("found")
    pairs, failures = loadable_files(manifests, found.select(F.col("file").alias("staged")))
    readable = found.where(F.col("content").isNotNull()).select("file", "content")
    return _rows_of(pairs, readable.join(pairs.select("file").distinct(), "file", "left_semi")), failures


def staged_json_rows(spark: SparkSession, prefix: str) -> DataFrame:
    """Accepted records of every staged gzip file under ``prefix`` (manifests
    and other files skipped): file relative to the prefix, guid, ts, temp."""
    parsed = parse_files(read_staged_files(spark, prefix))
    return parsed.where(F.col("accepted")).select("file", "guid", "ts", "temp")


# --------------------------------------------------------------------------
# Jobs


def _wire(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wire_record")


def split_json_records(spark: SparkSession, folder: str) -> DataFrame:
    return split_json_records_of(_wire(spark, folder))


def enforce_message_schema(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Type each body; rejected bodies are quarantined to the load-error log."""
    wire = _wire(spark, folder)
    warehouse = warehouse or new_work_folder(spark, "warehouse")
    typed = typed_bodies(wire)
    typed.where(~F.col("accepted")).select(
        ntz_literal(load_time()).alias("starttime"), F.lit("reading").alias("table_name"), "file",
        F.col("pos").cast("bigint").alias("pos"), F.col("body").alias("record"), "problems",
    ).write.mode("append").parquet(f"{warehouse}/load_error")
    return typed.select("file", "pos", "accepted", "guid", "ts", "temp", "bad_columns")


def staging_load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return staging_load_reconciliation_of(_wire(spark, folder))


def failed_manifests(spark: SparkSession, folder: str) -> DataFrame:
    return failed_manifests_of(read_table(spark, folder, "stage_manifest"), _wire(spark, folder))


def unmanifested_files(spark: SparkSession, folder: str) -> DataFrame:
    return unmanifested_files_of(_wire(spark, folder), read_table(spark, folder, "stage_manifest"))


def load_error_quarantine(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Write every failing staged record to the load-error log and return it."""
    warehouse = warehouse or new_work_folder(spark, "warehouse")
    quarantine_of(_wire(spark, folder), load_time()).write.mode("append").parquet(f"{warehouse}/load_error")
    return spark.read.parquet(f"{warehouse}/load_error")


def reading_ingest_batch(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load every staged file into ``warehouse`` (default: a new folder under
    the checkpoint root) and return the appended rows."""
    warehouse = warehouse or new_work_folder(spark, "warehouse")
    rows = ingest_wire_records(spark, _wire(spark, folder), warehouse)
    return rows.select("file", "guid", "ts", "temp", "id", F.col("created").alias("loaded"))


def reading_ingest_manifest(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load each manifest's files; failed manifests go to the load-error log."""
    warehouse = warehouse or new_work_folder(spark, "warehouse")
    rows, failures = manifest_load_of(read_table(spark, folder, "stage_manifest"), _wire(spark, folder))
    failures.select(
        ntz_literal(load_time()).alias("starttime"), F.lit("reading").alias("table_name"), "file",
        F.lit(0).cast("bigint").alias("pos"), F.lit(None).cast("string").alias("record"), "problems",
    ).write.mode("append").parquet(f"{warehouse}/load_error")
    return rows


def assign_identity_job(spark: SparkSession, folder: str, base: int = 0) -> DataFrame:
    """Number the reading rows afresh from ``base`` + 1."""
    rows = read_table(spark, folder, "reading").drop("id")
    return assign_identity(rows, base).select("id", "guid", "ts", "temp", "created")


def apply_load_defaults(spark: SparkSession, folder: str, now: datetime | None = None) -> DataFrame:
    """Readings loaded as (id, guid, ts, temp) get created = ``now``."""
    now = now or load_time()
    rows = read_table(spark, folder, "reading").select("id", "guid", "ts", "temp")
    return apply_defaults(rows, READING, now).select("id", "guid", "ts", "temp", "created")


def devices_with_defaults(spark: SparkSession, folder: str, now: datetime | None = None) -> DataFrame:
    """Devices loaded without the active column get active = true."""
    rows = read_table(spark, folder, "sensor_device").drop("active")
    return apply_defaults(rows, SENSOR_DEVICE, now or load_time())


FAILED_MANIFESTS_SQL = """
WITH e AS (SELECT manifest, written,
                  CASE WHEN starts_with(x.url, 's3x://telemetry-bucket/') THEN substr(x.url, 24) ELSE x.url END AS path,
                  coalesce(x.mandatory, false) AS mandatory
           FROM (SELECT manifest, written, unnest(entries) AS x FROM stage_manifest)),
     m AS (SELECT * FROM e WHERE path NOT IN (SELECT file FROM wire_record))
SELECT manifest, written, list_sort(list_distinct(list(path) FILTER (WHERE mandatory))) AS missing,
       count(DISTINCT path) FILTER (WHERE NOT mandatory) AS optional_missing
FROM m GROUP BY manifest, written
HAVING count(*) FILTER (WHERE mandatory) > 0
"""

UNMANIFESTED_FILES_SQL = """
WITH listed AS (SELECT CASE WHEN starts_with(x.url, 's3x://telemetry-bucket/') THEN substr(x.url, 24) ELSE x.url END AS path
                FROM (SELECT unnest(entries) AS x FROM stage_manifest))
SELECT file, count(DISTINCT pos) AS records, min(received) AS first_received
FROM wire_record WHERE file NOT IN (SELECT path FROM listed)
GROUP BY file
"""
