"""Staging and loading as one delivery: failures, manifests and the shared log."""

from __future__ import annotations

import datetime
import gzip
import os

import pytest
from thermolake.streaming import ingest

START = datetime.datetime(2026, 1, 1)


def _wire(spark, count=6, seconds=70):
    """Made-up pushed records, one every ``seconds`` seconds."""
    rows = [
        ("f", k, START + datetime.timedelta(seconds=seconds * k), f'{{"guid": "g-{k}", "ts": {k}, "temp": 1.5}}')
        for k in range(count)
    ]
    return spark.createDataFrame(rows, "file string, pos int, received timestamp_ntz, body string")


@pytest.mark.parametrize("table", ["_contents", "_parsed", "_ids", "load_error", "delivery_log", "reading"])
def test_failed_batch_leaves_no_rows_and_loads_in_the_next_run(spark, tmp_path, monkeypatch, table):
    for k in range(3):
        path = tmp_path / f"in/staged/2026/01/01/00/{k}.gz"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(f'{{"guid": "a{k}", "ts": 1, "temp": 1}}{{"guid": "b{k}", "ts": 2, "temp": 2}}'.encode()))
    write, broken = ingest._write, []

    def failing(rows, warehouse, name, batch_id):
        if name == table and batch_id == 1 and not broken:
            broken.append(name)
            raise OSError("made-up failure of the store")
        return write(rows, warehouse, name, batch_id)

    monkeypatch.setattr(ingest, "_write", failing)
    run = lambda: ingest.stream_ingest(spark, f"{tmp_path}/in", f"{tmp_path}/wh", f"{tmp_path}/ck", max_files_per_trigger=1)
    first = run().collect()
    assert broken and len(first) == 4 and len({r.id for r in first}) == 4
    statuses = [r.status for r in ingest.delivery_log(spark, f"{tmp_path}/wh").collect()]
    assert sorted(statuses) == ["failed", "ok", "ok"]
    for _ in range(2):
        rows = run().collect()
        assert sorted(r.guid for r in rows) == ["a0", "a1", "a2", "b0", "b1", "b2"]
        assert len({r.id for r in rows}) == 6
    assert {r.status for r in ingest.delivery_log(spark, f"{tmp_path}/wh").collect()} == {"ok"}
