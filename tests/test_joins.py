"""Joins of many readings with few rows per device keep the readings unsorted."""

from __future__ import annotations

from thermolake.operators.joins import salted_join
from thermolake.operators.star import join_readings


def _plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_readings_pass_by_a_hash_table_of_sensors(spark):
    readings = spark.createDataFrame([("g", 1), ("g", 2), ("h", 3)], "guid string, ts long")
    joined = join_readings(readings, spark.createDataFrame([("g", 7)], "message_guid string, site long"))
    assert "ShuffledHashJoin" in _plan(joined)
    assert sorted(tuple(row) for row in joined.collect()) == [(1, "g", 7), (2, "g", 7)]


def test_salted_rows_pass_by_a_hash_table(spark):
    readings = spark.createDataFrame([("g", 1), ("g", 2), ("h", 3)], "guid string, ts long")
    joined = salted_join(readings, spark.createDataFrame([("g", 7)], "guid string, mean long"), "guid", "ts")
    assert "ShuffledHashJoin" in _plan(joined)
    assert sorted(tuple(row) for row in joined.collect()) == [("g", 1, 7), ("g", 2, 7)]
