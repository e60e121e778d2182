"""Canonical ids, source spellings and daily activity on hand-worked rows.

The ids and readings are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from fleetlake.operators import activity, identity
from fleetlake.schemas import SILVER
from tests.compare import assert_same_rows

UUID = "518496c6-c086-409c-9d1a-5e27b63c8d6d"
VIN = "S503L30ULCX2V5AMG"


def test_canonical_ids(spark):
    cases = {
        UUID: UUID,
        UUID.upper(): UUID,
        f" {UUID}\t": UUID,
        f"{UUID}::suffix-making-it-long": UUID,
        VIN: VIN,
        VIN.lower(): VIN,
        f"{VIN} ": VIN,
        f"{VIN}::x": VIN,
        f"{VIN}X": f"{VIN}X",  # 18 id characters: not a VIN followed by a suffix
        "  odd id ": "odd id",
        "": "",
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.c for r in df.select("v", identity.canonical_vehicle_id("v").alias("c")).collect()}
    assert got == cases


def _t(minute, second=0, day=1):
    return dt.datetime(2026, 3, day, 10, minute, second)


def _silver(spark, rows):
    full = [(f"e{i}", v, "car", ts, ts, b, s, None) for i, (v, ts, b, s) in enumerate(rows)]
    return spark.createDataFrame(full, SILVER)


def test_source_mix(spark):
    sources = ["Rest_Poll ", "rest_poll", "rest_poll", None, "\tTELEMATICS_stream"]
    rows = [(f"e{i}", "v1", src, _t(i), _t(i), 50, 0.0, None) for i, src in enumerate(sources)]
    rows.append(("late", "v1", "rest_poll", _t(0, day=2), None, 50, 0.0, None))
    got = identity.source_mix_per_hour(spark.createDataFrame(rows, SILVER)).collect()
    expected = [
        (dt.datetime(2026, 3, 1, 10), "rest_poll", 3, 2),
        (dt.datetime(2026, 3, 1, 10), None, 1, 0),
        (dt.datetime(2026, 3, 1, 10), "telematics_stream", 1, 1),
        (dt.datetime(2026, 3, 2, 10), "rest_poll", 1, 1),
    ]
    assert_same_rows(got, expected, label="source mix")


def test_daily_activity(spark):
    nan = float("nan")
    rows = [
        ("v1", _t(0, 0), 50, 10.0),   # moving
        ("v1", _t(0, 30), 50, 0.0),   # same minute: moving, not parked
        ("v1", _t(1, 0), 51, 0.0),    # parked, battery up from 50: charging
        ("v1", _t(2, 0), 51, 0.0),    # parked, no rise
        ("v1", _t(3, 0), 52, nan),    # NaN speed: neither moving nor parked
        ("v1", _t(30, 0), 60, 0.0),   # rise, but 27 minutes after the last report
        ("v1", _t(31, 5), 59, 0.0),   # two readings in one minute: the later battery (61) counts
        ("v1", _t(31, 50), 61, 0.0),
        ("v1", _t(0, 0, day=2), 70, 0.0),  # next day, previous report a day earlier
        (None, _t(5), 10, 5.0),       # no vehicle: left out
    ]
    got = activity.vehicle_daily_activity(_silver(spark, rows)).collect()
    expected = [
        ("v1", dt.datetime(2026, 3, 1), 8, 6, 1, 2),
        ("v1", dt.datetime(2026, 3, 2), 1, 1, 0, 0),
    ]
    assert_same_rows(got, expected, label="daily activity")


def test_sessions(spark):
    nan = float("nan")
    rows = [
        ("a", "v1", "car", _t(0, 0), None, 80, 10.0, 100.0),
        ("b", "v1", "car", _t(0, 0), None, 79, nan, None),     # same time: the lower battery starts
        ("c", "v1", "car", _t(5, 0), None, 78, 20.0, 103.5),   # exactly 5 minutes later: same session
        ("d", "v1", "car", _t(10, 1), None, 70, 0.0, 104.0),   # 5:01 later: a new session
        ("e", "v1", "car", _t(11, 0), None, 71, nan, None),
        ("f", "v2", "car", _t(0, 0), None, 50, nan, None),     # only NaN speed and no odometer
        ("g", None, "car", _t(0, 0), None, 50, 1.0, 1.0),      # no vehicle: left out
        ("h", "v2", "car", None, None, 50, 1.0, 1.0),          # no time: left out
    ]
    got = activity.vehicle_sessions(spark.createDataFrame(rows, SILVER)).collect()
    expected = [
        ("v1", _t(0, 0), _t(5, 0), 3, 2, 3.5, 79, 78, 20.0),
        ("v1", _t(10, 1), _t(11, 0), 2, 2, 0.0, 70, 71, 0.0),
        ("v2", _t(0, 0), _t(0, 0), 1, 1, None, 50, 50, None),
    ]
    assert_same_rows(got, expected, label="sessions")
