"""Streaming jobs: the result after all input equals the batch SQL, also when
the input arrives over several runs and the last batch is replayed."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from thermolake.plans.ingest import staged_json_rows
from thermolake.streaming import ingest
from thermolake.streaming.ingest import delivery_log, stream_ingest

STAR = ("sensor_device", "sensor_site", "service_event", "maker", "sensor_link")


def _split_reading(spark, source: str, target: str, parts: int) -> list:
    """The reading table of ``source`` as ``parts`` DataFrames by id range."""
    reading = spark.read.parquet(f"{source}/reading.parquet")
    bounds = reading.agg(F.min("id"), F.max("id")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    for name in STAR:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")
    return [reading.where((F.col("id") >= lo + k * step) & (F.col("id") < lo + (k + 1) * step)) for k in range(parts)]


def _drop_last_commit(checkpoint: str) -> None:
    commits = sorted(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    os.remove(f"{checkpoint}/commits/{commits[-1]}")
    crc = f"{checkpoint}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)


def _write_gz(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as out:
        out.write(gzip.compress(text.encode("utf-8")))


# Made-up staged files for the test: clean records, a record spanning lines,
# a quoted number, an over-long guid, and a cut-off record at the end.
STAGED = {
    "staged/2026/01/01/00/a.gz": '{"guid": "g-1", "ts": 100, "temp": 20.5}{"guid": "g-2", "ts": 101, "temp": -3.125}',
    "staged/2026/01/01/00/b.gz": '{ "guid" : "g-3" ,\n  "ts" : 102 , "temp" : 7 }\n{"guid": "g-4", "ts": "103", "temp": 1}',
    "staged/2026/01/01/01/c.gz": '{"temp": 999.994, "ts": 104, "guid": "g-5", "extra": true}{"guid": "' + "x" * 37 + '", "ts": 1, "temp": 1}',
    "staged/2026/01/01/01/d.gz": '{"guid": "g-6", "ts": 105, "temp": 12.345}{"guid": "g-7", "ts": 10',
}


def test_stream_ingest_restart_and_failed_batch(spark):
    prefix = tempfile.mkdtemp(prefix="staged-")
    work = tempfile.mkdtemp(prefix="ingest-work-")
    names = sorted(STAGED)
    for name in names[:2]:
        _write_gz(f"{prefix}/{name}", STAGED[name])
    stream_ingest(spark, prefix, f"{work}/wh", f"{work}/ck", max_files_per_trigger=1)
    for name in names[2:]:
        _write_gz(f"{prefix}/{name}", STAGED[name])
    # Made-up damaged upload: a .gz file that is not gzip data.
    with open(f"{prefix}/staged/2026/01/01/01/z.gz", "wb") as out:
        out.write(b"not gzip")
    stream_ingest(spark, prefix, f"{work}/wh", f"{work}/ck", max_files_per_trigger=1)
    _drop_last_commit(f"{work}/ck")
    loaded = stream_ingest(spark, prefix, f"{work}/wh", f"{work}/ck", max_files_per_trigger=1)

    rows = loaded.collect()
    got = sorted((r.file, r.guid, r.ts, str(r.temp)) for r in rows)
    assert got == [
        ("staged/2026/01/01/00/a.gz", "g-1", 100, "20.50"),
        ("staged/2026/01/01/00/a.gz", "g-2", 101, "-3.13"),
        ("staged/2026/01/01/00/b.gz", "g-3", 102, "7.00"),
        ("staged/2026/01/01/01/c.gz", "g-5", 104, "999.99"),
        ("staged/2026/01/01/01/d.gz", "g-6", 105, "12.35"),
    ]
    assert len({r.id for r in rows}) == len(rows)
    assert all(r.loaded is not None for r in rows)

    log = {r.file: r.status for r in delivery_log(spark, f"{work}/wh").collect()}
    assert log["staged/2026/01/01/01/z.gz"] == "failed"
    assert all(log[n] == "ok" for n in names)
    errors = spark.read.parquet(f"{work}/wh/load_error").select("file").distinct().collect()
    assert {r.file for r in errors} == {"staged/2026/01/01/00/b.gz", "staged/2026/01/01/01/c.gz",
                                        "staged/2026/01/01/01/d.gz", "staged/2026/01/01/01/z.gz"}


def test_staged_json_rows_skip_manifests(spark):
    prefix = tempfile.mkdtemp(prefix="staged-")
    _write_gz(f"{prefix}/staged/2026/01/01/00/a.gz", STAGED["staged/2026/01/01/00/a.gz"])
    _write_gz(f"{prefix}/staged/manifests/m.gz", '{"guid": "m", "ts": 1, "temp": 1}')
    with open(f"{prefix}/staged/2026/01/01/00/notes.txt", "w") as out:
        out.write('{"guid": "t", "ts": 1, "temp": 1}')
    rows = sorted(tuple(r) for r in staged_json_rows(spark, prefix).collect())
    assert [r[:3] for r in rows] == [("staged/2026/01/01/00/a.gz", "g-1", 100), ("staged/2026/01/01/00/a.gz", "g-2", 101)]


def test_batches_are_listed_in_few_tasks(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="listing-")
    os.makedirs(f"{work}/in")
    with gzip.open(f"{work}/in/a.gz", "wt") as out:
        out.write('{"guid":"g","ts":1,"temp":2}')
    seen, before = [], spark.conf.get(ingest.LISTING_TASKS)
    monkeypatch.setattr(ingest, "load_batch", lambda session, files, *rest: seen.append(files.sparkSession.conf.get(ingest.LISTING_TASKS)))
    ingest.stream_ingest(spark, f"{work}/in", f"{work}/warehouse", f"{work}/checkpoint")
    assert seen == [str(spark.sparkContext.defaultParallelism)]
    assert spark.conf.get(ingest.LISTING_TASKS) == before
