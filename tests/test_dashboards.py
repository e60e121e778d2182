"""Dashboard filters and rankings on hand-made gold rows (made up for the test)."""

from __future__ import annotations

import datetime as dt

from fleetlake.operators import dashboards
from tests.compare import assert_same_rows

GOLD = "vehicle_id string, minute_ts timestamp, avg_speed_mph double, max_speed_mph double, " \
       "min_battery_percent int, event_count bigint"


def t(h):
    return dt.datetime(2026, 3, 9, h)


ROWS = [
    ("v1", t(0), 1.0, 1.0, 50, 2),
    ("v1", t(5), 2.0, 2.0, 40, 1),
    ("V1", t(5), 3.0, 3.0, 30, 1),       # another spelling: another vehicle
    ("v1 ", t(6), 3.0, 3.0, 30, 1),
    (None, t(5), 4.0, 4.0, 20, 3),
    ("v2", None, 5.0, 5.0, 10, 1),      # no minute
    ("v2", dt.datetime(2026, 3, 10), 6.0, 6.0, 60, 1),
]


def test_time_range_bounds(spark):
    gold = spark.createDataFrame(ROWS, GOLD)
    both = dashboards.time_range(gold, t(5), dt.datetime(2026, 3, 10)).collect()
    assert sorted((r.vehicle_id or "", r.minute_ts) for r in both) == \
        [("", t(5)), ("V1", t(5)), ("v1", t(5)), ("v1 ", t(6))]
    assert len(dashboards.time_range(gold, start=t(5)).collect()) == 5      # null minute never in range
    assert len(dashboards.time_range(gold, end=t(5)).collect()) == 1
    assert len(dashboards.time_range(gold).collect()) == len(ROWS)           # no bounds: every row


def test_for_vehicles_matches_exactly(spark):
    gold = spark.createDataFrame(ROWS, GOLD)
    by_list = dashboards.for_vehicles(gold, ["v1", "v1", "v2", None]).collect()
    ids = spark.createDataFrame([("v1",), ("v1",), ("v2",), (None,)], "id string")
    by_frame = dashboards.for_vehicles(gold, ids, broadcast_ids=True).collect()
    expected = [r for r in ROWS if r[0] in ("v1", "v2")]
    assert_same_rows(by_list, expected, label="ids as a list")
    assert_same_rows(by_frame, expected, label="ids as a frame")


def test_latest_per_vehicle_prefers_a_time_over_null(spark):
    gold = spark.createDataFrame(ROWS + [("v3", None, 7.0, 7.0, 70, 1)], GOLD)
    got = {r.vehicle_id: r.minute_ts for r in dashboards.latest_per_vehicle(gold).collect()}
    assert got == {"v1": t(5), "V1": t(5), "v1 ": t(6), None: t(5), "v2": dt.datetime(2026, 3, 10), "v3": None}


def test_weighted_rollup_equals_mean_over_readings(spark):
    gold = spark.createDataFrame(ROWS, GOLD)
    day = dashboards.fleet_daily_summary(gold).collect()
    on_9th = [r for r in day if r.day_ts == dt.datetime(2026, 3, 9)][0]
    readings = 2 + 1 + 1 + 1 + 3
    assert on_9th.event_count == readings
    assert abs(on_9th.avg_speed_mph - (1.0 * 2 + 2.0 + 3.0 + 3.0 + 4.0 * 3) / readings) < 1e-12
    assert (on_9th.max_speed_mph, on_9th.min_battery_percent) == (4.0, 20)
