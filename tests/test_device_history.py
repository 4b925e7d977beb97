"""What happened to a device, on small tables with the expected rows written out."""

from __future__ import annotations

import datetime
from decimal import Decimal

from comparison import plan_of

from thermolake.operators.medians import exact_medians
from thermolake.operators.star import Star
from thermolake.plans.device_history import DAY, calibration_shifts, clock_drift, hot_spells, installs, readings_at_site, totals_before
from thermolake.session import setting

READING = "id long, guid string, ts long, temp decimal(5,2), created timestamp_ntz"


def readings(spark, rows):
    return spark.createDataFrame([(i, g, t, Decimal(str(temp)), None) for i, (g, t, temp) in enumerate(rows)], READING)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_reading_belongs_to_the_latest_install(spark):
    star = Star(
        device=spark.createDataFrame([(1, True), (1, True), (2, None)], "id long, active boolean"),
        site=spark.createDataFrame([(10,), (11,), (12,), (12,)], "id long"),
        event=spark.createDataFrame([(100, 50, "INSTALLED"), (101, 2 * DAY, "INSTALLED"), (101, 4 * DAY + 7, "INSTALLED"), (102, 60, "Installed")], "id long, serviced long, action string"),
        maker=None,
        link=spark.createDataFrame(
            [(1, 1, 10, 100, "a"), (2, 1, 11, 101, "a"), (3, 1, 12, 101, "a"), (4, 1, 99, 101, "a"), (5, 2, 10, 100, "b"), (6, 1, 12, 102, "c")],
            "id long, sensor_id long, location_id long, history_id long, message_guid string",
        ),
    )
    times = [49, 50, DAY + 3, 2 * DAY - 1, 2 * DAY, 3 * DAY + 5, 4 * DAY + 6, 4 * DAY + 7, 90 * DAY]
    reading = readings(spark, [("a", t, 1) for t in times] + [("A", 99, 1), ("b", 99, 1), ("c", 99, 1)])
    found = readings_at_site(reading, installs(star)).select("ts", "link_id", "site_id", "installed").collect()
    at = lambda s: datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=s)
    want = [(t, 1, 10, at(50)) for t in times[1:4]] + [(t, 3, 12, at(2 * DAY)) for t in times[4:7]] + [(t, 3, 12, at(4 * DAY + 7)) for t in times[7:]]
    assert sorted(tuple(r) for r in found) == want


def test_hot_spells_go_on_over_midnight(spark):
    reading = readings(spark, [
        ("a", DAY - 700, 120), ("a", DAY - 100, 100), ("a", DAY - 100, 130), ("a", DAY + 500, 101), ("a", DAY + 600, 99), ("a", DAY + 601, 100),
        ("a", 3 * DAY, 150), ("b", 2 * DAY - 1, 100), ("b", 2 * DAY + 600, 100), ("c", 5, 99.99), ("d", DAY - 1, 100), ("d", DAY, 99), ("d", DAY + 1, 100),
    ])
    assert rows_of(hot_spells(reading, Decimal(100), 600)) == [
        ("a", 3 * DAY, 3 * DAY, 0, 1, Decimal("150.00")),
        ("a", DAY - 700, DAY + 500, 1200, 3, Decimal("130.00")),
        ("a", DAY + 601, DAY + 601, 0, 1, Decimal("100.00")),
        ("b", 2 * DAY - 1, 2 * DAY - 1, 0, 1, Decimal("100.00")),
        ("b", 2 * DAY + 600, 2 * DAY + 600, 0, 1, Decimal("100.00")),
        ("d", DAY - 1, DAY - 1, 0, 1, Decimal("100.00")),
        ("d", DAY + 1, DAY + 1, 0, 1, Decimal("100.00")),
    ]
    every_hour = readings(spark, [("e", 3600 * k, 100 + k % 7) for k in range(200)])
    assert rows_of(hot_spells(every_hour, Decimal(100), 3600)) == [("e", 0, 199 * 3600, 199 * 3600, 200, Decimal("106.00"))]


def test_calibration_windows_include_their_first_second(spark):
    at = 20 * DAY + 30
    reading = readings(spark, [
        ("a", at - 2 * DAY - 1, 90), ("a", at - 2 * DAY, 10), ("a", at - 1, 10.01), ("a", at - 1, 10.01), ("a", at, -20), ("a", at + 2 * DAY - 1, -20.01), ("a", at + 2 * DAY, 90),
        ("b", at - 5, 1), ("c", at, 1),
    ])
    event = spark.createDataFrame([(1, at, "CALIBRATED"), (1, at, "CALIBRATED"), (2, at + 1, "RE-CALIBRATED"), (3, at, "OTHER")], "id long, serviced long, action string")
    link = spark.createDataFrame([(1, "a"), (1, "b"), (1, "c"), (3, "a"), (2, "a")], "history_id long, message_guid string")
    d = Decimal
    assert rows_of(calibration_shifts(reading, event, link, 2)) == [
        ("a", at, 3, 2, d("10.00"), d("-20.00"), d("-30.00")),
        ("a", at + 1, 3, 2, d("0.00"), d("34.99"), d("34.99")),
    ]


def test_clock_drift_is_the_slope_of_daily_medians(spark):
    midnight = datetime.datetime(2026, 1, 1)
    seconds = int(midnight.replace(tzinfo=datetime.timezone.utc).timestamp())
    gaps = [("a", 0, 5), ("a", 0, 9), ("a", 1, 11), ("a", 4, -3), ("a", 4, -3), ("a", 4, 500), ("b", 2, -60), ("c", 0, 1), ("c", 3, 3)]
    rows = [(k, g, seconds + day * DAY - gap, Decimal(1), midnight + datetime.timedelta(days=day, microseconds=999_999)) for k, (g, day, gap) in enumerate(gaps)]
    df = spark.createDataFrame([*rows, (99, "a", 1, Decimal(1), None), (98, "z", 1, Decimal(1), None)], READING)
    assert rows_of(clock_drift(df)) == [("a", 6, 7.0, 3, -3.0), ("b", 1, -60.0, 1, None), ("c", 2, 2.0, 2, 0.666667)]


def test_medians_over_bucket_borders(spark):
    values = {"odd": [1, 1, 300], "even": [-5, 250, 260, 9000], "far": [-1000, 1000], "one": [256], "same": [7] * 9}
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "key string, v long")
    got = {r.key: (r.n, r["median"]) for r in exact_medians(df, ["key"], "v", 256).collect()}
    assert got == {"odd": (3, 1.0), "even": (4, 255.0), "far": (2, 0.0), "one": (1, 256.0), "same": (9, 7.0)}


def test_readings_without_a_calibration_are_not_sorted(spark):
    times = spark.createDataFrame([("a", 5)], "guid string, at long")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        totals = totals_before(readings(spark, [("a", 1, 2), ("b", 1, 3)]), times)
        semi = [line for line in plan_of(totals).splitlines() if "LeftSemi" in line]
        assert rows_of(totals) == [("a", 5, 1, 200)]
    assert semi and all("ShuffledHashJoin" in line for line in semi)
