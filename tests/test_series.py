"""Regular series and peer comparison, with the expected rows written out."""

from __future__ import annotations

import datetime
from decimal import Decimal
from itertools import count
from statistics import median

from thermolake.plans.series import on_grid, peer_deviations

D = Decimal


def readings(spark, rows):
    ids = count()
    return spark.createDataFrame([(next(ids), g, t, D(str(temp))) for g, t, temp in rows], "id long, guid string, ts long, temp decimal(5,2)")


def series(spark, rows, step=10, max_gap=25):
    found = on_grid(readings(spark, rows), step, max_gap).collect()
    return sorted((r.guid, r.ts, r.temp, r.gap) for r in found)


def test_short_gaps_are_bridged_and_long_ones_are_not(spark):
    rows = [("a", 5, 1), ("a", 30, 2), ("a", 56, 9), ("a", 60, 3), ("A", 9, 7), ("A", 11, 8)]
    assert series(spark, rows) == [
        ("A", 10, D("7.50"), 2), ("a", 10, D("1.20"), 25), ("a", 20, D("1.60"), 25), ("a", 30, D("2.00"), 0), ("a", 60, D("3.00"), 0),
    ]


def test_highest_id_wins_and_values_are_cut_toward_zero(spark):
    rows = [("a", 9, 5), ("a", 9, "-0.05"), ("a", 12, 0), ("b", 20, 1), ("c", 21, 1)]
    assert series(spark, rows) == [("a", 10, D("-0.03"), 3), ("b", 20, D("1.00"), 0)]


def test_gap_over_midnight(spark):
    assert series(spark, [("a", 86395, 10), ("a", 86405, 20)], step=5) == [
        ("a", 86395, D("10.00"), 0), ("a", 86400, D("15.00"), 10), ("a", 86405, D("20.00"), 0),
    ]


def test_deviation_from_the_median_of_the_others(spark):
    days = [datetime.date(2026, 1, k + 1) for k in range(4)]
    means = [
        {"a": 100, "b": 100, "c": 100, "d": 107}, {"a": -50, "b": 3, "c": 3, "d": 8, "e": 9},
        {"a": 1, "b": 2}, {"a": 5, "b": 6, "c": 8},
    ]
    rows = [(guid, 7, day, cents) for day, site in zip(days, means) for guid, cents in site.items()]
    daily = spark.createDataFrame(rows, "guid string, site_id long, day date, cents long")
    for peers in (1, 2, 3):
        away = {}
        for site in means:
            for guid, cents in site.items():
                others = [c for g, c in site.items() if g != guid]
                if len(others) >= peers:
                    away.setdefault(guid, []).append(cents - median(others))
        want = {guid: (len(values), D(str(median(values))) / 100) for guid, values in away.items()}
        assert {r.guid: (r.days, r.deviation) for r in peer_deviations(daily, peers).collect()} == want
