"""Fifteen hand-written messages with hand-worked expected tables.

The messages are made up for the test: inclusive bounds, both sides of a
minute edge, an unknown field, a zone offset, an exact repeat, out-of-range
battery and speed, a missing payload, a fraction in an int field, an
unparsable time, a missing vehicle, a cut body, a NaN speed and a reused id.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from fleetlake.operators import cleaning, messages, metrics
from tests.compare import assert_same_rows

BODIES = [
    '{"event_id":"e1","vehicle_id":"v1","event_time":"2026-01-01T00:00:00+00:00","ingest_time":"2026-01-01T00:00:01+00:00","source":"car","payload":{"battery_percent":80,"speed_mph":0,"odometer_miles":10.5}}',
    '{"event_id":"e2","vehicle_id":"v1","event_time":"2026-01-01T00:00:59.999999+00:00","payload":{"battery_percent":79,"speed_mph":30}}',
    '{"event_id":"e3","vehicle_id":"v1","event_time":"2026-01-01T00:01:00Z","extra":1,"payload":{"battery_percent":0,"speed_mph":60}}',
    '{"event_id":"e4","vehicle_id":"v2","event_time":"2026-01-01T02:00:30+02:00","payload":{"battery_percent":100,"speed_mph":10}}',
    '{"event_id":"e2","vehicle_id":"v1","event_time":"2026-01-01T00:00:59.999999+00:00","payload":{"battery_percent":79,"speed_mph":30}}',
    '{"event_id":"e5","vehicle_id":"v2","event_time":"2026-01-01T00:00:40Z","payload":{"battery_percent":101,"speed_mph":5}}',
    '{"event_id":"e6","vehicle_id":"v2","event_time":"2026-01-01T00:00:41Z","payload":{"battery_percent":-1,"speed_mph":5}}',
    '{"event_id":"e7","vehicle_id":"v2","event_time":"2026-01-01T00:00:42Z","payload":{"battery_percent":50,"speed_mph":-0.5}}',
    '{"event_id":"e8","vehicle_id":"v2","event_time":"2026-01-01T00:00:43Z"}',
    '{"event_id":"e9","vehicle_id":"v2","event_time":"2026-01-01T00:00:44Z","payload":{"battery_percent":80.5,"speed_mph":5}}',
    '{"event_id":"e10","vehicle_id":"v2","event_time":"nope","payload":{"battery_percent":40,"speed_mph":20}}',
    '{"event_id":"e11","event_time":"2026-01-01T00:01:10Z","payload":{"battery_percent":60,"speed_mph":40}}',
    '{"event_id":"e12","vehicle_id":"v2","payl',
    '{"event_id":"e13","vehicle_id":"v3","event_time":"2026-01-01T00:02:00Z","payload":{"battery_percent":70,"speed_mph":NaN}}',
    '{"event_id":"e1","vehicle_id":"v1","event_time":"2026-01-01T00:01:30Z","payload":{"battery_percent":78,"speed_mph":20}}',
]

NAN = math.nan


def m(minute):
    return dt.datetime(2026, 1, 1, 0, minute)


@pytest.fixture(scope="module")
def bronze(spark):
    df = spark.createDataFrame([(bytearray(b.encode()),) for b in BODIES], "value binary")
    return messages.decode_messages(df)


@pytest.fixture(scope="module")
def silver(bronze):
    return cleaning.refine(bronze)


def test_layer_sizes(bronze, silver):
    assert bronze.count() == 15
    assert silver.count() == 9
    assert cleaning.clean(silver).count() == 5


def test_vehicle_minutes(silver):
    expected = [
        ("v1", m(0), 20.0, 30.0, 79, 3),
        ("v1", m(1), 40.0, 60.0, 0, 2),
        ("v2", m(0), 10.0, 10.0, 100, 1),
        ("v2", None, 20.0, 20.0, 40, 1),
        ("v3", m(2), NAN, NAN, 70, 1),
        (None, m(1), 40.0, 40.0, 60, 1),
    ]
    assert_same_rows(metrics.vehicle_minute_metrics(silver).collect(), expected, label="A1")


def test_fleet_minutes(silver):
    expected = [(m(0), 17.5, 79, 4), (m(1), 40.0, 0, 3), (m(2), NAN, 70, 1), (None, 20.0, 40, 1)]
    assert_same_rows(metrics.fleet_minute_metrics(silver).collect(), expected, label="A2")


def test_state_route_equals_direct_route(silver):
    state = metrics.vehicle_minute_state(silver)
    assert_same_rows(metrics.vehicle_minutes_from_state(state).collect(),
                     metrics.vehicle_minute_metrics(silver).collect(), label="vehicle state")
    assert_same_rows(metrics.fleet_minutes_from_state(state).collect(),
                     metrics.fleet_minute_metrics(silver).collect(), label="fleet state")


def test_clean_windows(silver):
    clean = cleaning.clean(silver)
    vehicle = [
        ("v1", m(0), m(1), 79.5, 15.0, 2),
        ("v1", m(1), m(2), 39.0, 40.0, 2),
        ("v2", m(0), m(1), 100.0, 10.0, 1),
    ]
    assert_same_rows(metrics.vehicle_window_metrics(clean).collect(), vehicle, label="A3")
    fleet = [(m(0), m(1), 2, 259 / 3, 40 / 3, 3), (m(1), m(2), 1, 39.0, 40.0, 2)]
    assert_same_rows(metrics.fleet_window_metrics(clean).collect(), fleet, label="A4")


def test_encode_round_trip(spark, silver):
    bodies = messages.encode_messages(silver).select("value")
    decoded = cleaning.refine(messages.decode_messages(bodies.selectExpr("encode(value, 'UTF-8') AS value")))
    assert_same_rows(decoded.collect(), silver.collect(), label="round trip")


def test_time_forms(spark):
    from fleetlake.functions.times import parse_iso_time

    cases = {
        "2026-03-05T10:11:12.345678+00:00": dt.datetime(2026, 3, 5, 10, 11, 12, 345678),
        "2026-03-05T10:11:12Z": dt.datetime(2026, 3, 5, 10, 11, 12),
        "2026-03-05T10:11:12.345Z": dt.datetime(2026, 3, 5, 10, 11, 12, 345000),
        "2026-03-05T10:11:12+05:30": dt.datetime(2026, 3, 5, 4, 41, 12),
        "2026-03-05T10:11:12-07:00": dt.datetime(2026, 3, 5, 17, 11, 12),
        "2026-03-05 10:11:12": dt.datetime(2026, 3, 5, 10, 11, 12),
        "2026": dt.datetime(2026, 1, 1),
        "2026-03": dt.datetime(2026, 3, 1),
        "2026-03-05": dt.datetime(2026, 3, 5),
        "1772592402": None, "": None, "invalid": None, "--": None,
        "0000-00-00T00:00:00": None, "13/03/2026 10:00": None, "10:11:12": None,
        "2026-03-05T10:11:12 UTC": None, "2026-02-30T00:00:00Z": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ts for r in df.select("t", parse_iso_time("t").alias("ts")).collect()}
    assert got == cases


def test_nan_speed_survives_row_group_statistics(spark, scratch_dir):
    """A row group whose only passing reading is NaN is still read.

    Parquet statistics leave NaN out, so a pushed-down ``speed >= 0`` would
    skip the first row group below (max -1.0) and lose its NaN reading.
    """
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    path = os.path.join(scratch_dir, "nan_row_groups.parquet")
    table = pa.table({
        "battery_percent": pa.array([50, 50, 50, 50], pa.int32()),
        "speed_mph": pa.array([-1.0, NAN, -2.0, 3.0], pa.float64()),
    })
    pq.write_table(table, path, row_group_size=2)
    kept = cleaning.valid_speed(spark.read.parquet(path)).collect()
    speeds = sorted(r.speed_mph for r in kept if not math.isnan(r.speed_mph))
    assert speeds == [3.0]
    assert sum(math.isnan(r.speed_mph) for r in kept) == 1
