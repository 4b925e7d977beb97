"""Merging many small staged files into few larger ones.

Sensors that send now and then leave a small gzip file per minute, and a load
spends most of its time opening them. Compaction lays the texts of a day's files
end to end and cuts the row where a merged file is full, so every source file
stays whole and can be found again by its position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.operators.sequence import total_before
from thermolake.plans.staging import manifests_for
from thermolake.session import new_work_folder
from thermolake.sources.staged_json import merge_gzip_files, text_sizes, write_manifests

MERGED_BYTES = 1024 * 1024
FILES_PER_TASK = 2000
TASK_BYTES = 64 * 1024 * 1024


def compact_staged_files(spark: SparkSession, files: DataFrame, root: str, target: str, size: int = MERGED_BYTES) -> DataFrame:
    """Merge staged gzip files day by day and list each day's merged files in a
    manifest under ``target``.

    ``files`` has file (a path below ``root``), day and records. Within a day
    they are merged in the order of their paths; a merged file takes those that
    begin within its ``size`` bytes of decompressed text. Returns, per source
    file: file, day, part (the merged file's number that day), position and bytes
    (where its text is in the merged file) and records. Files that are missing or
    are not gzip data are left out of both. Source files stay where they are."""
    work = new_work_folder(spark, "compaction")
    listed = files.select("file", "day", "records")
    # The lists are tiny beside the files they name, so the tasks are counted
    # by what they have to read.
    tasks = -(-listed.count() // FILES_PER_TASK)
    sized = text_sizes(listed.repartition(max(tasks, 1), "file"), root).where("bytes IS NOT NULL")
    placed = total_before(sized, "day", "file", "bytes", "before", f"{work}/sizes")

    part = F.floor(F.col("before") / size)
    folder = F.date_format("day", "yyyy/MM/dd")
    merged = F.concat(F.lit("merged/"), folder, F.lit("/part-"), F.lpad(part.cast("string"), 9, "0"), F.lit(".gz"))
    planned = placed.select("file", "day", part.alias("part"), "bytes", "records", merged.alias("merged"))
    total = spark.read.parquet(f"{work}/sizes").agg(F.sum("bytes")).first()[0] or 0
    together = planned.repartition(max(tasks, -(-total // TASK_BYTES), 1), "merged").sortWithinPartitions("merged", "file")
    merge_gzip_files(together, root, target).write.parquet(f"{work}/merged")

    done = spark.read.parquet(f"{work}/merged")
    outputs = done.select(F.col("merged").alias("path"), folder.alias("folder")).distinct()
    write_manifests(manifests_for(outputs, per_file=False, root="merged/"), target, f"{work}/manifests")
    return done.select("file", "day", "part", "position", "bytes", "records")
