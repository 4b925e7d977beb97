"""Finding readings that were loaded more than once."""

from __future__ import annotations

from comparison import plan_of
from thermolake.plans.readings import replayed_readings_of


def test_readings_are_dealt_out_before_they_are_grouped(spark):
    rows = [(1, "a", 5, 1), (2, "a", 5, 1), (3, "a", 5, 2), (4, "A", 5, 1)]
    reading = spark.createDataFrame(rows, "id long, guid string, ts long, temp int").selectExpr("*", "CAST(NULL AS TIMESTAMP_NTZ) AS created")
    found = replayed_readings_of(reading)
    # Grouping first would hold nearly every reading of a task in memory.
    assert "Aggregate" not in plan_of(found).split("Exchange", 1)[1]
    assert [(r.guid, r.copies, r.first_id, r.last_id) for r in found.collect()] == [("a", 2, 1, 2)]
