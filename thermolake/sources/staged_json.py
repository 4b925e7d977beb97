"""Staged gzip JSON files and the manifests that list them.

Staged files sit in hour folders under a prefix, with manifests under
``<prefix>/staged/manifests/``. Each gzip file is read whole (gzip cannot be
split) and its records are split and typed by ``operators.records``.

Files are read with the binary-file source (one row per file) and
decompressed by a small Arrow-batched helper, so that a file that is not
gzip data becomes a load error of that one file instead of failing the
whole read.
"""

from __future__ import annotations

import gzip
import re
import shutil
import sys
import zlib

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from thermolake.streaming.sources import MAX_FILE_AGE

# The decompression helper is shipped to executors by value, so workers need
# pandas but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bucket URL prefix that manifest entries carry in front of the staged path.
STAGE_URL_PREFIX = "s3x://telemetry-bucket/"
MANIFEST_DIR = "manifests"
CHUNK_BYTES = 1 << 20
# What opening a small file costs, as bytes read meanwhile. Spark's own figure
# gives a task only 32 files.
OPEN_COST = ("spark.sql.files.openCostInBytes", str(1 << 16))


_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:"


def _bare(path: str) -> str:
    """A path without its scheme and leading slashes."""
    return re.sub(_SCHEME, "", path).lstrip("/").rstrip("/")


def relative_path(path_col: Column, prefix: str) -> Column:
    """The part of a file path below ``prefix``, schemes ignored on both."""
    bare = F.regexp_replace(F.regexp_replace(path_col, _SCHEME, ""), r"^/+", "")
    return F.regexp_replace(bare, "^" + re.escape(_bare(prefix) + "/"), "")


def _gunzip_one(data: bytes | None) -> str | None:
    """Decompressed text of one gzip file; None when it is not gzip data."""
    if data is None:
        return None
    try:
        return gzip.decompress(data).decode("utf-8", errors="replace")
    except (OSError, EOFError, zlib.error):
        return None


def _gunzip(data: pd.Series) -> pd.Series:
    return data.map(_gunzip_one)


gunzip_text = F.pandas_udf(_gunzip, StringType())


def _gzip_reader(reader):
    return reader.format("binaryFile").option("pathGlobFilter", "*.gz").option("recursiveFileLookup", True)


def _as_text(raw: DataFrame, prefix: str) -> DataFrame:
    return raw.select(relative_path(F.col("path"), prefix).alias("file"), gunzip_text(F.col("content")).alias("content"))


def read_staged_files(spark: SparkSession, prefix: str) -> DataFrame:
    """Every ``.gz`` file under ``prefix`` (manifests skipped), one row per
    file: file (path relative to prefix) and content (decompressed text)."""
    raw = _gzip_reader(spark.read).load(prefix).select("path", "content")
    raw = raw.where(~relative_path(F.col("path"), prefix).contains(f"/{MANIFEST_DIR}/"))
    return _as_text(raw, prefix)


def read_listed_files(spark: SparkSession, prefix: str, paths: list[str]) -> DataFrame:
    """Only the listed staged files (paths relative to ``prefix``)."""
    if not paths:
        return spark.createDataFrame([], "file string, content string")
    full = [f"{prefix.rstrip('/')}/{p}" for p in paths]
    return _as_text(spark.read.format("binaryFile").load(full).select("path", "content"), prefix)


def file_system(root: str):
    """Arrow's file system for ``root`` and the path within it. Hadoop's names
    for S3 are mapped to Arrow's; other schemes that Arrow lacks raise."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", root.rstrip("/")))


def _write_files(files: DataFrame, root: str, ledger: str, compress: bool) -> DataFrame:
    def write(batches):
        (fs, base), folders = file_system(root), set()
        for batch in batches:
            sizes = []
            # One text at a time leaves Arrow's memory.
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                target = f"{base}/{path}"
                folder = target.rsplit("/", 1)[0]
                if folder not in folders:
                    fs.create_dir(folder, recursive=True)
                    folders.add(folder)
                data = content.as_buffer()
                data = gzip.compress(data) if compress else data
                with fs.open_output_stream(target, compression=None) as out:
                    out.write(data)
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(sizes, pa.int64())], names=["path", "bytes"])

    written = files.select("path", "content").mapInArrow(write, "path string, bytes bigint")
    written.write.mode("overwrite").parquet(ledger)
    return files.sparkSession.read.parquet(ledger)


def write_gzip_files(files: DataFrame, root: str, ledger: str) -> DataFrame:
    """Write each (path, content) row as one gzip file at ``root``/<path>
    holding exactly the UTF-8 bytes of content, and record (path, bytes) of
    every written file in the Parquet table ``ledger``, which is returned.

    Spark's text writer ends every row with a line separator, so it cannot
    write a file whose content is bodies joined with no delimiter; each task
    writes its own rows through Arrow's file systems instead. Paths are
    chosen by the caller and deterministic, so a retried or speculative task
    overwrites the same files with the same bytes.
    """
    return _write_files(files, root, ledger, compress=True)


def write_manifests(manifests: DataFrame, root: str, ledger: str) -> DataFrame:
    """Write each row (manifest, entries) as one JSON file at
    ``root``/<manifest>; ``ledger`` records them as for gzip files."""
    files = manifests.select(F.col("manifest").alias("path"), F.to_json(F.struct("entries")).alias("content"))
    return _write_files(files, root, ledger, compress=False)


def read_paths(paths: DataFrame, root: str) -> DataFrame:
    """Exactly the gzip files that ``paths`` (column path, relative to
    ``root``) names: file, found, and content (null if the file is missing or
    is not gzip data). Tasks open the files, so no list reaches the driver."""

    def rows(files: list[tuple[str, bool, str | None]]) -> pa.RecordBatch:
        names, found, texts = zip(*files)
        return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(found), pa.array(texts, pa.string())], names=["file", "found", "content"])

    def read(batches):
        fs, base = file_system(root)
        for batch in batches:
            files, size = [], 0
            for path in batch.column("path").to_pylist():
                try:
                    with fs.open_input_stream(f"{base}/{path}", compression=None) as file:
                        data = file.read()
                except FileNotFoundError:
                    data = None
                text = _gunzip_one(data)
                files.append((path, data is not None, text))
                size += len(text or "")
                # Small files go on together, large ones by themselves.
                if size >= CHUNK_BYTES:
                    yield rows(files)
                    files, size = [], 0
            if files:
                yield rows(files)

    return paths.select("path").mapInArrow(read, "file string, found boolean, content string")


def text_sizes(files: DataFrame, root: str) -> DataFrame:
    """``files`` (with a column ``file``, a path below ``root``) with ``bytes``,
    the decompressed size; null if the file is missing or is not gzip data."""

    def size(fs, path: str) -> int | None:
        try:
            with fs.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as text:
                return sum(map(len, iter(lambda: text.read(CHUNK_BYTES), b"")))
        except (OSError, EOFError, zlib.error):
            return None

    def measure(batches):
        fs, base = file_system(root)
        for pdf in batches:
            yield pdf.assign(bytes=pd.array([size(fs, f"{base}/{path}") for path in pdf["file"]], dtype="Int64"))

    return files.mapInPandas(measure, StructType([*files.schema.fields, StructField("bytes", LongType())]))


def merge_gzip_files(files: DataFrame, root: str, target: str) -> DataFrame:
    """Write the texts of ``files`` (columns file and merged, paths below
    ``root`` and ``target``) back to back into the gzip files that ``merged``
    names, and add ``position``, where each begins. The rows of a merged file
    follow one another in one partition. Texts pass through in chunks, and a task
    that runs again writes the same bytes."""

    def merge(batches):
        (source, below), (fs, base) = file_system(root), file_system(target)
        name, raw, out = None, None, None

        def close():
            if out:
                out.close()
                raw.close()

        for pdf in batches:
            positions = []
            for path, merged in zip(pdf["file"], pdf["merged"]):
                if merged != name:
                    close()
                    name = merged
                    fs.create_dir(f"{base}/{name}".rsplit("/", 1)[0], recursive=True)
                    raw = fs.open_output_stream(f"{base}/{name}", compression=None)
                    out = gzip.GzipFile(filename="", fileobj=raw, mode="wb", mtime=0)
                positions.append(out.tell())
                with source.open_input_stream(f"{below}/{path}", compression=None) as packed, gzip.GzipFile(fileobj=packed) as text:
                    shutil.copyfileobj(text, out, CHUNK_BYTES)
            yield pdf.assign(position=pd.Series(positions, index=pdf.index, dtype="int64"))
        close()

    return files.mapInPandas(merge, StructType([*files.schema.fields, StructField("position", LongType())]))


def batch_id_of(file: Column) -> Column:
    """The delivery batch of a staged file, from its path below the staging
    root, so that staging and loading log it under the same number."""
    return F.xxhash64(file).bitwiseAND(F.lit(2**63 - 1))


def path_in_bucket(url: Column) -> Column:
    """The path below the staging root that a bucket url names; a path stays."""
    return F.when(url.startswith(STAGE_URL_PREFIX), F.substring(url, len(STAGE_URL_PREFIX) + 1, 1 << 30)).otherwise(url)


def manifest_entries(manifests: DataFrame) -> DataFrame:
    """One row per (manifest, listed path): path is the staged file named by
    the entry's url without the bucket prefix; a path listed twice in one
    manifest is one entry, mandatory if any listing is."""
    e = manifests.select("manifest", "written", F.explode("entries").alias("e"))
    return e.groupBy("manifest", "written", path_in_bucket(F.col("e.url")).alias("path")).agg(
        F.max(F.coalesce(F.col("e.mandatory"), F.lit(False))).alias("mandatory")
    )


def read_manifests(spark: SparkSession, path: str) -> DataFrame:
    """All manifest files under ``path``: one JSON object with ``entries`` each."""
    schema = "entries array<struct<url:string,mandatory:boolean>>"
    raw = spark.read.schema(schema).option("multiLine", True).option("recursiveFileLookup", True).json(path)
    return raw.select(
        F.col("_metadata.file_path").alias("manifest"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("written"),
        "entries",
    )


def stream_staged_files(spark: SparkSession, prefix: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Staged gzip files under ``prefix`` as a stream of whole files."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = _gzip_reader(spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(prefix).select("path", "content")
    raw = raw.where(~relative_path(F.col("path"), prefix).contains(f"/{MANIFEST_DIR}/"))
    return _as_text(raw, prefix)
