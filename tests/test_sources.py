"""Options of the broker reader, and what the stored files let a search skip."""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from fleetlake.operators.dashboards import for_vehicles
from fleetlake.sources import topic
from fleetlake.sources.lake import Lake
from fleetlake.sources.parts import write_parts


def test_offset_ranges_name_their_partitions_only():
    opts = topic.offset_range_options("host:9092", [("cars", 0, 5, 9), ("cars", 2, 0, None), ("vans", 1, 7, 7)])
    assert json.loads(opts["assign"]) == {"cars": [0, 2], "vans": [1]}
    assert json.loads(opts["startingOffsets"]) == {"cars": {"0": 5, "2": 0}, "vans": {"1": 7}}
    assert json.loads(opts["endingOffsets"]) == {"cars": {"0": 9, "2": -1}, "vans": {"1": 7}}
    assert "subscribe" not in opts and opts["failOnDataLoss"] == "true"
    with pytest.raises(ValueError, match="two ranges"):
        topic.offset_range_options("host:9092", [("cars", 0, 5, 9), ("cars", 0, 9, 12)])
    with pytest.raises(ValueError, match="no offset ranges"):
        topic.offset_range_options("host:9092", [])


def test_time_ranges_are_rounded_up_to_milliseconds():
    start, end = datetime(2026, 3, 9, 0, 0, 0, 1, timezone.utc), datetime(2026, 3, 10, tzinfo=timezone.utc)
    opts = topic.time_range_options("host:9092", "cars", start, end)
    assert (opts["startingTimestamp"], opts["endingTimestamp"]) == ("1773014400001", "1773100800000")
    assert opts["startingOffsetsByTimestampStrategy"] == "latest"
    with pytest.raises(ValueError, match="time zone"):
        topic.time_range_options("host:9092", "cars", datetime(2026, 3, 9), end)


def _rows_scanned(df) -> int:
    """Rows that the file scan of ``df`` handed on when it ran."""
    df._jdf.queryExecution().executedPlan().executeCollect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_files_without_a_vehicle_are_skipped(spark, tmp_path):
    """Ids made up for this test, too many for a dictionary; the searched one lies between others."""
    id_of = lambda n: str(uuid.uuid5(uuid.NAMESPACE_OID, str(n)))
    n = 80_000
    rows = spark.createDataFrame([(id_of(i),) for i in range(n)], "vehicle_id string").select(
        "vehicle_id", F.timestamp_seconds(F.lit(1773014400)).alias("event_ts"), F.lit("a").alias("part")).coalesce(1)
    lake = Lake(str(tmp_path))
    write_parts(rows, lake, "readings", "one", sort_by=["event_ts"])
    rows.write.parquet(f"{tmp_path}/plain")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        stored, plain = spark.read.parquet(f"{tmp_path}/readings"), spark.read.parquet(f"{tmp_path}/plain")
        absent, present = id_of("absent"), id_of(5)
        assert _rows_scanned(for_vehicles(plain, [absent])) == n
        assert _rows_scanned(for_vehicles(stored, [absent])) == 0
        assert for_vehicles(stored, [present]).count() == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
