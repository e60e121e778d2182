"""Gold maintained on a stream of the stored tables.

Streams follow the tables' own files, oldest first. Gold tables on disk are
current after each micro-batch and equal the batch aggregate over every row
stored so far.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import cleaning, dashboards, messages as wire
from fleetlake.plans import gold, tables
from fleetlake.plans.jobs import _lake
from fleetlake.schemas import MESSAGE, SILVER
from fleetlake.sources.lake import Lake
from fleetlake.streaming.control import run_to_end

#: Files of a micro-batch.
MAX_FILES = 1000


def _silver_stream(spark: SparkSession, folder: str) -> DataFrame:
    return tables.stream(spark, folder, "telemetry_silver", SILVER, MAX_FILES)


def _followed(spark: SparkSession, name: str, stream: DataFrame, silver: Callable[[], DataFrame],
              kept: Sequence[gold.GoldTable] = gold.MINUTES) -> Lake:
    """A lake whose gold tables followed the stream to its end."""
    lake = _lake(spark, name)
    run_to_end(gold.follow_silver(stream, silver, lake, kept, drain=True))
    return lake


def _one(spark: SparkSession, folder: str, name: str, kept: gold.GoldTable) -> DataFrame:
    lake = _followed(spark, name, _silver_stream(spark, folder), lambda: tables.silver(spark, folder), [kept])
    return gold.read_gold(spark, lake, kept)


def stream_vehicle_minutes(spark: SparkSession, folder: str) -> DataFrame:
    lake = _followed(spark, "stream_vehicle_minutes", _silver_stream(spark, folder), lambda: tables.silver(spark, folder))
    return gold.read_vehicle_minutes(spark, lake)


def stream_fleet_minutes(spark: SparkSession, folder: str) -> DataFrame:
    lake = _followed(spark, "stream_fleet_minutes", _silver_stream(spark, folder), lambda: tables.silver(spark, folder))
    return gold.read_fleet_minutes(spark, lake)


def live_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The fleet's charts per minute, read from gold that follows silver and its arrivals."""
    arrivals = tables.stream(spark, folder, "silver_arrivals", SILVER, MAX_FILES)
    stored = lambda: tables.silver(spark, folder).union(tables.arrivals(spark, folder))
    lake = _followed(spark, "live_dashboard", _silver_stream(spark, folder).union(arrivals), stored)
    return dashboards.fleet_charts(gold.read_vehicle_minutes(spark, lake), gold.read_fleet_minutes(spark, lake))


def stream_vehicle_windows(spark: SparkSession, folder: str) -> DataFrame:
    return _one(spark, folder, "stream_vehicle_windows", gold.VEHICLE_WINDOWS)


def stream_fleet_windows(spark: SparkSession, folder: str) -> DataFrame:
    return _one(spark, folder, "stream_fleet_windows", gold.FLEET_WINDOWS)


def stream_approx_fleet_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet one-minute windows on the silver stream, distinct vehicles counted by a sketch of fixed size."""
    return _one(spark, folder, "stream_approx_fleet_windows", gold.APPROX_FLEET_WINDOWS)


def stream_messages_to_vehicle_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """One stream from broker records to silver and gold, both current after each micro-batch."""
    lake = _lake(spark, "stream_messages")
    silver = cleaning.refine(wire.decode_messages(tables.stream(spark, folder, "telemetry_messages", MESSAGE, MAX_FILES)))
    run_to_end(gold.stream_silver(silver, lake, "telemetry", gold.MINUTES, drain=True))
    return gold.read_vehicle_minutes(spark, lake)
