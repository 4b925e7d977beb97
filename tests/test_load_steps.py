"""Single steps of a load, with the expected rows written out, and the order of
the reports that have one."""

from __future__ import annotations

import datetime
from decimal import Decimal

from thermolake.operators.defaults import apply_defaults
from thermolake.plans import diagnostics
from thermolake.plans.delivery import delivery_lag_percentiles_of
from thermolake.tables import READING, SENSOR_DEVICE


def test_left_out_columns_get_their_defaults(spark):
    now = datetime.datetime(2026, 1, 1, 12, 0, 0, 123456)
    reading = spark.createDataFrame([(1, "a", 5, Decimal("1.50"))], "id long, guid string, ts long, temp decimal(5,2)")
    assert apply_defaults(reading, READING, now).select("id", "created").collect() == [(1, now)]
    device = spark.createDataFrame([(1, "a")], "id long, guid string")
    assert apply_defaults(device, SENSOR_DEVICE, now).first()["active"] is True
    given = spark.createDataFrame([(1, None)], "id long, active boolean")
    assert apply_defaults(given, SENSOR_DEVICE, now).first()["active"] is None


def test_reports_keep_their_order(spark, folder, duck):
    hosts = [r[0] for r in diagnostics.distinct_remote_hosts(spark, folder).collect()]
    assert hosts == sorted(hosts, reverse=True) and len(hosts) > 1
    times = [r.recordtime for r in diagnostics.connections_by_prefix(spark, folder).collect()]
    assert times == sorted(times, reverse=True) and len(times) > 1
    starts = [r.starttime for r in diagnostics.recent_load_errors(spark, folder).collect()]
    assert starts == [r[0] for r in duck.execute("SELECT starttime FROM load_error ORDER BY starttime DESC LIMIT 10").fetchall()]


def test_lag_percentiles_of_a_day(spark):
    start = datetime.datetime(2026, 1, 1, 23, 59, 59)
    after = lambda s: start + datetime.timedelta(seconds=s)
    rows = [(start, "Staging ", k, 1, 0, "ok") for k in range(200)] + [(after(k + 0.5), "loading", k, 1, 0, "failed") for k in range(200)]
    rows += [(after(2), "staging", 900, 1, 0, "ok"), (after(1), "loading", 900, 1, 0, "ok"), (start, "staging", 901, 1, 0, "ok"), (start, "loading", 902, 1, 0, "ok")]
    log = spark.createDataFrame(rows + rows[:5], "logged_at timestamp_ntz, stage string, batch_id long, records long, rejected long, status string")
    got = sorted(tuple(r) for r in delivery_lag_percentiles_of(log).collect())
    assert got == [(datetime.date(2026, 1, 1), 200, 99, 189, 197), (datetime.date(2026, 1, 2), 1, -1, -1, -1)]
