"""Physical plan shape: pushdown, pruning, shuffles, single parse, no Python."""

from __future__ import annotations

import pytest

from fleetlake.operators import cleaning, dashboards, messages, metrics
from fleetlake.plans import batch, tables
from tests.conftest import data_dir


def plan(df) -> str:
    """The formatted physical plan, untruncated."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_vehicle_minutes_shuffle_once_and_prune_columns(spark, folder):
    p = plan(batch.vehicle_minute_metrics(spark, folder))
    assert p.count("Exchange (") == 1
    assert "ReadSchema: struct<vehicle_id:string,event_ts:timestamp,battery_percent:int,speed_mph:double>" in p
    assert "partial_avg" in p


def test_time_range_reaches_the_scan(spark, folder, tmp_path):
    gold = metrics.vehicle_minute_metrics(tables.silver(spark, folder))
    path = str(tmp_path / "gold")
    gold.write.parquet(path)
    p = plan(dashboards.time_range(spark.read.parquet(path), batch.DAY_START, batch.DAY_END))
    assert "PushedFilters: [IsNotNull(minute_ts), GreaterThanOrEqual(minute_ts," in p


def test_range_checks_reach_the_scan(spark, folder):
    p = plan(cleaning.refine(tables.bronze(spark, folder)))
    assert "GreaterThanOrEqual(payload.battery_percent,0)" in p


def test_each_body_is_parsed_once(spark, folder):
    p = plan(batch.vehicle_minutes_from_messages(spark, folder))
    assert p.split("\n\n", 1)[1].count("from_json(") == 1


def test_top_one_per_key_limits_before_the_shuffle(spark, folder):
    p = plan(batch.dedup_events(spark, folder))
    assert "WindowGroupLimit" in p and "Partial" in p
    p = plan(batch.latest_reading_per_vehicle(spark, folder))
    assert "Partial" in p


def test_chosen_vehicles_are_broadcast(spark, folder):
    assert "BroadcastHashJoin" in plan(batch.vehicle_minutes_for_vehicles(spark, folder)) or \
        "BroadcastExchange" in plan(batch.vehicle_minutes_for_vehicles(spark, folder))


@pytest.mark.parametrize("name", [n for n in dir(batch) if not n.startswith("_") and callable(getattr(batch, n))
                                  and getattr(getattr(batch, n), "__module__", "") == batch.__name__])
def test_no_python_in_any_report(spark, folder, name):
    p = plan(getattr(batch, name)(spark, folder))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p
    assert "SortAggregate" not in p, "every aggregate should run in hash aggregation"


def test_encode_is_single_stage(spark, folder):
    p = plan(messages.encode_messages(tables.silver(spark, folder)))
    assert "Exchange (" not in p


def test_partitioned_writes_give_few_files_per_date(spark, folder, tmp_path):
    """Gold written by date: a small table holds one file per date, not one per task and date."""
    import glob

    from fleetlake.sources.lake import replace_layer, with_event_date

    gold = with_event_date(metrics.vehicle_minute_metrics(tables.silver(spark, folder)), "minute_ts")
    path = str(tmp_path / "gold_by_date")
    replace_layer(gold, path, partition_by=["event_date"], sort_by=["minute_ts"])
    dates = glob.glob(f"{path}/event_date=*")
    files = glob.glob(f"{path}/event_date=*/*.parquet")
    assert len(dates) > 5 and len(files) == len(dates)


@pytest.mark.parametrize("name", ["vehicle_outages", "vehicle_daily_activity", "vehicle_sessions"])
def test_per_vehicle_windows_see_minutes_not_readings(spark, folder, name):
    """Below the per-vehicle window, readings are already hash-grouped by (vehicle, minute).

    So a vehicle that sends a large share of all readings brings at most one
    row per minute of the span into its window partition, and no reading is
    sorted on the way.
    """
    import datetime as dt
    import re

    from fleetlake.operators import outages

    if name == "vehicle_outages":
        df = outages.vehicle_outages(tables.silver(spark, folder), as_of=dt.datetime(2026, 3, 16))
    else:
        df = getattr(batch, name)(spark, folder)
    p = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")
    assert "SortAggregate" not in p
    lines = p.splitlines()
    window = next(i for i, line in enumerate(lines) if "Window [" in line)
    below = lines[window + 1:]
    scan = next(i for i, line in enumerate(below) if "FileScan" in line)
    assert any(re.search(r"HashAggregate\(keys=\[vehicle_id#\d+, [^,\]]+\]", line) for line in below[:scan])


@pytest.mark.parametrize("name", ["time_range_vehicle_minutes", "time_range_fleet_minutes", "battery_chart_filtered", "events_chart_time_range"])
def test_time_ranges_reach_the_scan(spark, name):
    plan = getattr(batch, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(event_ts" in plan and "LessThan(event_ts" in plan


def test_battery_drain_keeps_its_tasks_small(spark, folder):
    """Adaptive execution leaves the partitions of a repartition by number as they are."""
    p = plan(batch.battery_drain(spark, folder))
    assert "REPARTITION_BY_NUM" in p and "REPARTITION_BY_COL" not in p
