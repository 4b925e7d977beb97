"""The daily rollup and the table of ranges that it is stored in."""

from __future__ import annotations

import datetime
from decimal import Decimal

from comparison import plan_of
from thermolake.plans.daily_rollup import apply_load, figures, rollup_table
from thermolake.plans.range_table import RangeTable

D = Decimal
DAY = 86400


def load(spark, *rows):
    rows = [(i, guid, ts, D(temp)) for i, guid, ts, temp in rows]
    return spark.createDataFrame(rows, "id long, guid string, ts long, temp decimal(5,2)")


def test_loads_change_only_their_days(spark, tmp_path):
    first, second, third = (datetime.date(2026, 1, k) for k in (1, 2, 3))
    table = rollup_table(spark, str(tmp_path / "daily"))
    assert apply_load(table, load(spark, (5, "a", 10, "1.00"), (6, "a", 20, "2.01"), (7, "b", DAY, "-3.00")), first) == [0, 1]
    # A repeated reading with a lower id, and one that replaces an earlier one.
    later = load(spark, (1, "a", 10, "9.00"), (8, "a", 20, "2.02"), (9, "c", 30, "4.00"))
    assert apply_load(table, later, third) == [0]
    want = [
        ("a", datetime.date(1970, 1, 1), 2, D("1.00"), D("2.02"), D("1.51"), 2, third),
        ("b", datetime.date(1970, 1, 2), 1, D("-3.00"), D("-3.00"), D("-3.00"), 1, first),
        ("c", datetime.date(1970, 1, 1), 1, D("4.00"), D("4.00"), D("4.00"), 1, third),
    ]
    assert sorted(map(tuple, figures(table).collect())) == want
    apply_load(table, later, third)
    assert sorted(map(tuple, figures(table).collect())) == want
    # A load that comes late is counted, and the latest one stays the latest.
    apply_load(table, load(spark, (2, "b", DAY, "5.00")), second)
    apply_load(table, load(spark, (3, "a", 10, "5.00")), second)
    assert [(r.loads, r.last_load) for r in figures(table).orderBy("guid").collect()] == [(3, third), (2, second), (1, third)]


def test_a_load_moves_its_rows_once(spark, tmp_path, monkeypatch):
    written = []
    monkeypatch.setattr(RangeTable, "merge", lambda table, days, build: written.append(build(table.rows())))
    apply_load(rollup_table(spark, str(tmp_path / "daily")), load(spark, (1, "a", 10, "1.00")), datetime.date(2026, 1, 1))
    assert plan_of(written[0]).count("Exchange") == 1


def test_a_merge_that_comes_second_starts_over(spark, tmp_path):
    rows = lambda *values: spark.createDataFrame(list(values), "name string, size long, week int")
    table, other = (RangeTable(spark, str(tmp_path / "t"), "name string, size long, week int", "week") for _ in range(2))
    table.merge([1, 2], lambda _: rows(("a", 1, 1), ("b", 2, 2)))
    seen = []

    def late(stored):
        seen.append(sorted(r.name for r in stored.collect()))
        if len(seen) == 1:
            other.merge([1], lambda old: old.union(rows(("c", 3, 1))))
        return stored.union(rows(("d", 4, 1)))

    assert table.merge([1], late) == [1]
    assert seen == [["a"], ["a", "c"]]
    assert sorted(r.name for r in table.rows().collect()) == ["a", "b", "c", "d"]
    assert table.merge([], late) == []
