"""Gold refresh, serving tables, incremental refresh, merge and the approximate counts."""

from __future__ import annotations

import math
import tempfile
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.operators import cleaning, dashboards, forecast, messages, metrics, outages
from fleetlake.plans import batch, gold, jobs, merge, tables
from fleetlake.schemas import SILVER
from fleetlake.sources.lake import Lake, replace_layer
from fleetlake.sources.object_store import object_store_conf
from fleetlake.sources.parts import listed
from fleetlake.sources.topic import topic_options
from tests.compare import assert_same_rows
from tests.conftest import data_dir

ODD = "odd"


def new_lake() -> Lake:
    return Lake(tempfile.mkdtemp(prefix="run-"))


def assert_gold_equals_silver(spark, lake, silver):
    assert_same_rows(gold.read_silver(spark, lake).collect(), silver.collect(), label="silver")
    assert_same_rows(gold.read_vehicle_minutes(spark, lake).collect(), metrics.vehicle_minute_metrics(silver).collect(), label="vehicle minutes")
    assert_same_rows(gold.read_fleet_minutes(spark, lake).collect(), metrics.fleet_minute_metrics(silver).collect(), label="fleet minutes")


def first_arrivals(spark, arrivals):
    """A few arrivals in few event hours, one of them without a time."""
    return spark.createDataFrame(arrivals.orderBy("event_ts", "event_id").take(1) + arrivals.filter("event_ts > '2026-03-05'").orderBy("event_ts", "event_id").take(5), SILVER)


def test_increment_rewrites_only_the_hours_it_touches(spark):
    d = data_dir("sf0.001")
    lake = Lake(new_lake().root, period_hours=1)
    silver, arrivals = tables.silver(spark, d), tables.arrivals(spark, d)
    gold.load_silver(spark, silver, lake, "base", gold.MINUTES)
    before = set(listed(spark, lake, gold.VEHICLE_MINUTES.name))
    few = first_arrivals(spark, arrivals)
    gold.refresh_gold_incremental(spark, few, lake, 1)
    replaced = {p.part for p in before - set(listed(spark, lake, gold.VEHICLE_MINUTES.name))}
    assert replaced and replaced <= gold.touched_periods(few, lake)
    assert_gold_equals_silver(spark, lake, silver.unionByName(few))


def test_retried_increment_replaces_its_earlier_attempt(spark):
    d = data_dir(ODD)
    lake = new_lake()
    silver, arrivals = tables.silver(spark, d), tables.arrivals(spark, d)
    gold.load_silver(spark, silver, lake, "base")  # gold is built whole by the first increment
    gold.refresh_gold_incremental(spark, arrivals.withColumn("event_ts", F.expr("event_ts - INTERVAL 1 DAY")), lake, 1)
    gold.refresh_gold_incremental(spark, arrivals, lake, 1)
    assert_gold_equals_silver(spark, lake, silver.unionByName(arrivals))


def test_a_run_stopped_before_the_switch_changes_nothing(spark, monkeypatch):
    d = data_dir("sf0.001")
    lake = new_lake()
    silver, arrivals = tables.silver(spark, d), tables.arrivals(spark, d)
    gold.load_silver(spark, silver, lake, "base", gold.MINUTES)
    merge.store_dedup(spark, silver, lake)
    open_plan = gold.read_vehicle_minutes(spark, lake)
    stored = merge.read_dedup(spark, lake).collect()

    def stop(*_):
        raise RuntimeError("stopped")

    for module, job in ((gold, lambda: gold.refresh_gold_incremental(spark, arrivals, lake, 1)),
                        (gold, lambda: gold.refresh_gold(spark, arrivals, lake)),
                        (merge, lambda: merge.merge_arrivals(spark, arrivals, lake))):
        with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
            patched.setattr(module, "switch", stop)
            job()
    assert_gold_equals_silver(spark, lake, silver)
    assert_same_rows(merge.read_dedup(spark, lake).collect(), stored, label="merge")
    gold.refresh_gold_incremental(spark, arrivals, lake, 1)
    assert_same_rows(open_plan.collect(), metrics.vehicle_minute_metrics(silver).collect(), label="a plan made before")


def test_merge_equals_dedup_of_union_and_is_idempotent(spark):
    d = data_dir(ODD)
    lake = new_lake()
    merge.store_dedup(spark, tables.silver(spark, d), lake)
    merge.merge_arrivals(spark, tables.arrivals(spark, d), lake)
    expected = cleaning.dedup_events(tables.silver(spark, d).unionByName(tables.arrivals(spark, d))).collect()
    assert_same_rows(merge.read_dedup(spark, lake).collect(), expected, label="merge")
    merge.merge_arrivals(spark, tables.arrivals(spark, d), lake)
    assert_same_rows(merge.read_dedup(spark, lake).collect(), expected, label="merge rerun")


def test_merge_inserts_new_keys_and_replaces_only_later_receipts(spark):
    """Made-up readings: an earlier receipt replaces, a later one does not, null keys merge too."""
    import datetime as dt

    def t(h):
        return dt.datetime(2026, 3, 5, h)

    def row(eid, ts, ingest, battery, vehicle="v1"):
        return (eid, vehicle, "car", ts, ingest, battery, 1.0, None)

    stored = [row("k1", t(1), t(10), 50), row("k2", t(2), t(10), 60), row(None, None, t(10), 70),
              row("k4", dt.datetime(2026, 3, 6), None, 10)]
    arrivals = [
        row("k1", t(1), t(9), 51),           # received earlier: replaces
        row("k2", t(2), t(11), 61),          # received later: ignored
        row("k2", t(2), t(10), 60),          # exact redelivery: nothing changes
        row("k3", t(3), t(12), 80),          # new key
        row("k3", t(3), t(12), 79),          # same receipt, lower battery: this copy wins
        row(None, None, t(9), 71),           # null key received earlier: replaces
        row("k4", dt.datetime(2026, 3, 6), t(1), 11),   # stored receipt time is null: replaces
    ]
    lake = new_lake()
    merge.store_dedup(spark, spark.createDataFrame(stored, SILVER), lake)
    merge.merge_arrivals(spark, spark.createDataFrame(arrivals, SILVER), lake)
    expected = cleaning.dedup_events(spark.createDataFrame(stored + arrivals, SILVER)).collect()
    got = merge.read_dedup(spark, lake)
    assert_same_rows(got.collect(), expected, label="merge")
    assert sorted((r.event_id or "", r.battery_percent) for r in got.collect()) == \
        [("", 71), ("k1", 51), ("k2", 60), ("k3", 79), ("k4", 11)]
    merge.merge_arrivals(spark, spark.createDataFrame(arrivals, SILVER), lake)
    assert_same_rows(merge.read_dedup(spark, lake).collect(), expected, label="merge rerun")


@pytest.mark.parametrize("few", [0, merge.FEW_KEYS])
def test_merge_shuffles_stored_rows_only_for_very_many_keys(spark, monkeypatch, few):
    """Made-up readings of three days; of every tenth an earlier copy arrives, of every other tenth a later one."""
    monkeypatch.setattr(merge, "FEW_KEYS", few)
    reading = ("CASE WHEN id % 50 > 0 THEN concat('e', id) END event_id", "'v' vehicle_id", "'car' source",
               "timestamp_seconds(1772600000 + 700 * id) event_ts", "1.0D speed_mph", "2.0D odometer_miles")
    stored = spark.range(300).selectExpr(*reading, "timestamp_seconds(1773000000) ingest_ts", "50 battery_percent").select(*SILVER.names)
    late = spark.range(0, 400, 5).selectExpr(*reading, "timestamp_seconds(1773000000 + IF(id % 10 = 0, -1, 1)) ingest_ts", "51 battery_percent").select(*SILVER.names)
    lake = new_lake()
    merge.store_dedup(spark, stored, lake)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        copies = merge.stored_copies(late, merge.read_dedup(spark, lake))
        assert copies.count() == len({(r.event_id, r.event_ts) for r in stored.join(late, "event_ts", "left_semi").collect()})
        assert ("Exchange hashpartitioning" in copies._jdf.queryExecution().executedPlan().toString()) == (few == 0)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    for _ in range(2):
        merge.merge_arrivals(spark, late, lake)
        assert_same_rows(merge.read_dedup(spark, lake).collect(), cleaning.dedup_events(stored.unionByName(late)).collect(), label="merge")


@pytest.mark.parametrize("folder", ["sf0.01", ODD])
def test_approximate_vehicle_counts(spark, folder):
    d = data_dir(folder)
    exact = {r.window_start: r.total_vehicles for r in batch.fleet_window_metrics(spark, d).collect()}
    approx = batch.approx_fleet_window_metrics(spark, d).collect()
    assert len(approx) == len(exact)
    errors = [abs(r.total_vehicles - exact[r.window_start]) / max(exact[r.window_start], 1) for r in approx]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors) and max(errors) <= 0.15
    s = tables.silver(spark, d).filter(F.col("event_ts").isNotNull())
    days = s.groupBy(dashboards.bucket("event_ts", "day").alias("day_ts")).agg(
        F.count_distinct("vehicle_id").alias("n"), F.count(F.lit(1)).alias("rows"))
    exact_days = {r.day_ts: (r.n, r.rows) for r in days.collect()}
    for r in batch.approx_active_vehicles_per_day(spark, d).collect():
        n, rows = exact_days[r.day_ts]
        assert r.total_events == rows and abs(r.active_vehicles - n) <= 0.15 * max(n, 1)


def test_outages_match_python(spark):
    d = data_dir("sf0.001")
    silver = tables.silver(spark, d)
    got = outages.vehicle_outages(silver, gap_minutes=30).collect()
    rows = silver.filter("vehicle_id IS NOT NULL AND event_ts IS NOT NULL").select(
        "vehicle_id", "event_ts", "ingest_ts").collect()
    as_of = max(r.event_ts for r in rows)
    by_vehicle, fine = {}, set()
    for r in rows:
        by_vehicle.setdefault(r.vehicle_id, []).append(r.event_ts)
        if r.ingest_ts is None or (r.ingest_ts - r.event_ts).total_seconds() <= 30 * 86400:
            fine.add((r.vehicle_id, r.event_ts.replace(second=0, microsecond=0)))
    suspect = lambda v, t: t is not None and (v, t.replace(second=0, microsecond=0)) not in fine
    expected = []
    for v, ts in by_vehicle.items():
        ts = sorted(ts) + [None]
        for a, b in zip(ts, ts[1:]):
            gap = ((b or as_of) - a).total_seconds() / 60
            if gap > 30:
                expected.append((v, a, b, gap, b is None, suspect(v, a) or suspect(v, b)))
    assert_same_rows(got, expected, label="outages")


def test_forecast_matches_least_squares(spark):
    series = spark.createDataFrame([(i, 50 + 0.5 * i + (i % 3)) for i in range(30)], "i int, y double").select(
        F.timestamp_seconds(F.lit(1_772_000_000 - 1_772_000_000 % 60) + F.col("i") * 60).alias("minute_ts"), "y")
    got = forecast.trend_forecast(series, "y", periods=3, high=None).collect()
    x = np.arange(30) - 29
    y = np.array([50 + 0.5 * i + (i % 3) for i in range(30)])
    slope, intercept = np.polyfit(x, y, 1, w=2.0 ** (x / 360 / 2))  # polyfit squares its weights
    for h, r in enumerate(got, start=1):
        assert math.isclose(r.forecast, intercept + slope * h, rel_tol=1e-9)
        assert r.lower < r.forecast < r.upper


def test_pivot_series_one_column_per_vehicle(spark):
    d = data_dir("sf0.001")
    pivoted = batch.pivot_series(spark, d)
    chosen = [r.vehicle_id for r in dashboards.busiest_vehicles(tables.silver(spark, d)).collect()]
    assert pivoted.columns == ["minute_ts", *chosen]
    vm = batch.vehicle_minute_metrics(spark, d).filter(F.col("vehicle_id").isin(chosen))
    assert pivoted.count() == vm.select("minute_ts").distinct().count()


def test_gold_sql_views(spark):
    rows = jobs.gold_sql(spark, data_dir("sf0.001"))
    total = rows.agg(F.sum("event_count")).first()[0]
    assert total == tables.silver(spark, data_dir("sf0.001")).count()
    assert spark.sql("SELECT count(*) FROM gold_fleet_minute_metrics").first()[0] > 0


def test_connector_options():
    opts = topic_options("broker:9092", "vehicle_telemetry")
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "vehicle_telemetry",
                    "startingOffsets": "earliest", "failOnDataLoss": "true"}
    conf = object_store_conf("http://store:9000", access_key="k", secret_key="s")
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert conf["spark.hadoop.fs.s3a.connection.establish.timeout"] == "5000"
    assert conf["spark.hadoop.fs.s3a.connection.timeout"] == "10000"


def test_message_files_round_trip_and_refuse_an_existing_folder(spark, tmp_path):
    from fleetlake.operators import messages
    from fleetlake.sources.topic import write_message_files

    d = data_dir("sf0.001")
    silver = tables.silver(spark, d)
    path = str(tmp_path / "bodies")
    write_message_files(messages.encode_messages(silver), path)
    back = spark.read.text(path).selectExpr("encode(value, 'UTF-8') AS value")
    assert_same_rows(cleaning.refine(messages.decode_messages(back)).collect(), silver.collect(), label="files")
    with pytest.raises(Exception, match="already exists"):
        write_message_files(messages.encode_messages(silver), path)


def test_replacing_a_table_drops_dates_that_are_gone(spark, scratch_dir):
    path = f"{scratch_dir}/replaced"
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for dates in (["2026-03-02", "2026-03-03"], ["2026-03-03"]):
            replace_layer(spark.createDataFrame([(d, 1) for d in dates], "event_date string, n int"), path, ["event_date"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert spark.read.parquet(path).count() == 1


def test_streamed_and_loaded_silver_are_read_together(spark, tmp_path):
    silver, arrivals = (f(spark, data_dir("sf0.001")) for f in (tables.silver, tables.arrivals))
    lake = new_lake()
    silver.write.parquet(str(tmp_path / "rows"))
    stream = spark.readStream.schema(silver.schema).parquet(str(tmp_path / "rows"))
    stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "log")).trigger(availableNow=True).start(lake.silver).awaitTermination()
    gold.refresh_gold(spark, gold.read_silver(spark, lake), lake)
    gold.refresh_gold_incremental(spark, arrivals, lake, 1)
    both = silver.unionByName(arrivals)
    assert gold.read_silver(spark, lake).count() == both.count()
    full = gold.refresh_gold(spark, gold.read_silver(spark, lake), lake).collect()
    assert_same_rows(full, metrics.vehicle_minute_metrics(both).collect(), label="full refresh over both")


def test_repair_appends_lost_readings_once(spark):
    d = data_dir("sf0.001")
    lake = new_lake()
    gold.load_silver(spark, tables.silver(spark, d), lake, "base")
    held = gold.read_silver(spark, lake).count()
    records = tables.messages(spark, d)
    ranges = messages.offset_ranges(records, batch.DAY_START, batch.DAY_END)
    day = records.filter((F.col("timestamp") >= F.lit(batch.DAY_START)) & (F.col("timestamp") < F.lit(batch.DAY_END)))
    found = gold.repair_silver(spark, records, ranges, lake)
    keys = {(r.event_id, r.event_ts) for r in cleaning.refine(messages.decode_messages(day)).collect()}
    stored = {(r.event_id, r.event_ts) for r in tables.silver(spark, d).collect()}
    rows = found.collect()
    assert len(rows) == len({(r.event_id, r.event_ts) for r in rows}) > 0
    assert keys - stored <= {(r.event_id, r.event_ts) for r in rows}
    assert gold.repair_silver(spark, records, ranges, lake).count() == 0
    assert gold.read_silver(spark, lake).count() == held + len(rows)


def test_encoded_messages_are_files_that_decode_to_silver(spark):
    d = data_dir("odd")
    bodies = jobs.encode_messages(spark, d)
    assert bodies.inputFiles()
    back = cleaning.refine(messages.decode_messages(bodies.select(F.col("value").cast("binary").alias("value"))))
    assert_same_rows(back.collect(), tables.silver(spark, d).collect(), label="encoded")


def test_saved_table_is_replaced_and_open_to_sql(spark):
    d = data_dir("sf0.001")
    first = jobs.vehicle_vs_fleet_table(spark, d).collect()
    jobs.vehicle_vs_fleet_table(spark, d)
    assert_same_rows(spark.sql("SELECT * FROM vehicle_vs_fleet").collect(), first, label="table")
