"""Deliveries by manifest and the recovery of what they leave out. All records
are made up."""

from __future__ import annotations

import datetime
import glob
from decimal import Decimal

import pytest

from thermolake.plans.load_store import LoadStore
from thermolake.plans.manifest_loads import LOG_DDL, READING_DDL, delivered_batches, manifest_delivery_run, recover_unloaded_files
from thermolake.tables import LOAD_ERROR_DDL

START = datetime.datetime(2026, 1, 1)
URL = "s3x://telemetry-bucket/"


def _body(guid, temp="1.005"):
    return f'{{"guid": "{guid}", "ts": 7, "temp": {temp}}}'


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    bodies = {"a.gz": [_body("a0"), '{"guid": "cut', _body("a2", 1000)], "b.gz": [_body("b0")], "c.gz": [_body("c0"), _body("c0")], "d.gz": [_body("d0")]}
    rows = [(f"staged/{f}", k, START, b) for f, bs in bodies.items() for k, b in enumerate(bs)]
    spark.createDataFrame(rows + rows[:2], "file string, pos int, received timestamp_ntz, body string").write.parquet(f"{folder}/wire_record.parquet")
    entry = lambda name, mandatory=True: (f"{URL}staged/{name}", mandatory)
    manifests = [
        (f"{URL}staged/manifests/1", [entry("a.gz"), entry("a.gz"), entry("gone.gz", False)]),
        (f"{URL}staged/manifests/2", [entry("b.gz"), entry("gone.gz")]),
        ("staged/manifests/3", [entry("c.gz", None)]),
        ("staged/manifests/4", []),
    ]
    spark.createDataFrame([(m, START, e) for m, e in manifests], "manifest string, written timestamp_ntz, entries array<struct<url:string,mandatory:boolean>>").write.parquet(f"{folder}/stage_manifest.parquet")
    return folder


def test_delivery_by_manifest(spark, stored, tmp_path):
    for run in range(2):
        rows = manifest_delivery_run(spark, stored, str(tmp_path)).collect()
        got = sorted((r.manifest[-1], r.files, r.records, r.accepted, r.status) for r in rows)
        assert got == [("1", 1, 3, 1, "ok"), ("2", 1, 1, 0, "failed"), ("3", 1, 2, 2, "ok"), ("4", 0, 0, 0, "ok")]
        assert {r.manifest for r in rows} == {f"{URL}staged/manifests/1", f"{URL}staged/manifests/2", "staged/manifests/3", "staged/manifests/4"}
        assert len({r.batch_id for r in rows}) == 4 and all(r.staged_at <= r.loaded_at for r in rows)
        store = LoadStore(spark, f"{tmp_path}/warehouse")
        readings = store.table("reading", READING_DDL).collect()
        assert sorted((r.id, r.guid) for r in readings) == sorted(zip(range(1, 4), [r.guid for r in sorted(readings, key=lambda r: r.id)]))
        assert sorted(r.guid for r in readings) == ["a0", "c0", "c0"]
        errors = store.table("load_error", LOAD_ERROR_DDL).collect()
        assert sorted(e.file for e in errors) == ["staged/a.gz"] * 2 + ["staged/manifests/2"] * (run + 1)
    assert delivered_batches(LoadStore(spark, f"{tmp_path}/none")).count() == 0


def test_recovery_loads_each_left_file_once(spark, stored, tmp_path):
    cents = Decimal("1.01")
    for _ in range(2):
        rows = recover_unloaded_files(spark, stored, str(tmp_path)).collect()
        assert sorted(tuple(r) for r in rows) == [("staged/b.gz", "failed", "b0", 7, cents), ("staged/d.gz", "unlisted", "d0", 7, cents)]
    log = LoadStore(spark, str(tmp_path)).table("delivery_log", LOG_DDL).collect()
    assert sorted((r.file, r.records, r.rejected) for r in log) == [("staged/b.gz", 1, 0), ("staged/d.gz", 1, 0)]


def test_unfinished_and_simultaneous_loads(spark, tmp_path):
    store = LoadStore(spark, str(tmp_path))
    row = lambda last_id: spark.createDataFrame([(last_id + 1, "g")], "id long, guid string")

    def breaks(last_id, work):
        row(last_id).write.parquet(f"{tmp_path}/reading/load=load-broken")
        raise OSError("made-up failure of the store")

    with pytest.raises(OSError):
        store.publish(breaks)
    assert store.table("reading", "id long, guid string").count() == 0
    tries = []

    def overtaken(last_id, work):
        if not tries:
            tries.append(last_id)
            store.publish(lambda last_id, work: {"reading": row(last_id)})
        return {"reading": row(last_id)}

    store.publish(overtaken)
    assert sorted(r.id for r in store.table("reading", "id long, guid string").collect()) == [1, 2]


def test_many_small_manifests_are_read_in_few_tasks(spark, tmp_path):
    folder, n = str(tmp_path / "tables"), 600
    spark.createDataFrame([("staged/a.gz", 0, START, _body("a0"))], "file string, pos int, received timestamp_ntz, body string").write.parquet(f"{folder}/wire_record.parquet")
    manifests = [(f"staged/manifests/{k}", START, [(f"{URL}staged/a.gz", True)]) for k in range(n)]
    spark.createDataFrame(manifests, "manifest string, written timestamp_ntz, entries array<struct<url:string,mandatory:boolean>>").write.parquet(f"{folder}/stage_manifest.parquet")
    assert manifest_delivery_run(spark, folder, str(tmp_path / "work")).where("accepted = 1").count() == n
    parts = glob.glob(f"{tmp_path}/work/warehouse/_work/*/manifests/*.parquet")
    # Written by the staging and by the load, each in about a task per core.
    assert 0 < len(parts) <= 2 * spark.sparkContext.defaultParallelism + 2
