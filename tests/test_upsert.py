"""Merging batches of readings into a stored table."""

from __future__ import annotations

import datetime

from comparison import plan_of
from thermolake.plans.range_table import RangeTable
from thermolake.plans.warehouse import upsert_readings

LOADED = datetime.datetime(2026, 1, 1)


def _batch(spark, *rows):
    rows = [(i, guid, ts, None, LOADED) for i, guid, ts in rows]
    return spark.createDataFrame(rows, "id long, guid string, ts long, temp decimal(5,2), created timestamp_ntz")


def test_every_merge_keeps_earlier_keys_and_the_largest_id(spark, tmp_path):
    target = str(tmp_path / "readings")
    for k in range(4):
        upsert_readings(spark, target, _batch(spark, (10 + k, f"g{k}", k)))
    upsert_readings(spark, target, _batch(spark, (20, "g0", 0)))
    merged = upsert_readings(spark, target, _batch(spark, (10, "g0", 0)))
    assert sorted((r.guid, r.id) for r in merged.collect()) == [("g0", 20), ("g1", 11), ("g2", 12), ("g3", 13)]


def test_an_unfinished_merge_is_passed_over(spark, tmp_path):
    target = tmp_path / "readings"
    upsert_readings(spark, str(target), _batch(spark, (1, "a", 1)))
    left = target / "part=unfinished" / "day_number=0"
    left.mkdir(parents=True)
    (left / "part-0.parquet").write_bytes(b"cut off")
    merged = upsert_readings(spark, str(target), _batch(spark, (2, "b", 1)))
    assert sorted(r.guid for r in merged.collect()) == ["a", "b"]


def test_a_merge_moves_its_rows_once(spark, tmp_path, monkeypatch):
    written = []
    monkeypatch.setattr(RangeTable, "merge", lambda table, days, build: written.append(build(table.rows())))
    upsert_readings(spark, str(tmp_path / "readings"), _batch(spark, (1, "a", 1)))
    plan = plan_of(written[0])
    assert plan.count("Exchange") == 1 and "rangepartitioning(day_number" in plan
