"""Gold tables kept in step with silver, and their serving copies.

Silver on disk is the only source of gold. A full refresh aggregates all of
it. After a batch load or a micro-batch, the periods it touches (a lake's
``period_hours``) are aggregated again from all their silver, so it doesn't matter how or in
which order readings arrived: a late one corrects its old minute, and doing a
step again changes nothing. Readers see each step whole (see ``sources.parts``).

Silver is scanned once per refresh. The stored vehicle-minute table also holds
the sum and count behind each mean, and fleet minutes are added up from it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from fleetlake.functions.times import MICROS, utc_date
from fleetlake.operators import metrics
from fleetlake.operators.cleaning import refine
from fleetlake.operators.corrections import missing_readings
from fleetlake.operators.messages import decode_messages, in_offset_ranges
from fleetlake.schemas import (
    FLEET_MINUTE,
    FLEET_MINUTE_COLUMNS,
    FLEET_WINDOW,
    SILVER,
    SILVER_COLUMNS,
    VEHICLE_MINUTE_COLUMNS,
    VEHICLE_MINUTE_STATE,
    VEHICLE_WINDOW,
)
from fleetlake.sources.jdbc import DEFAULT_CONNECTIONS, ensure_time_index, publish_jdbc, read_jdbc, replace_rows
from fleetlake.sources.lake import DATE_PARTITION, Lake, in_partitions
from fleetlake.sources.parts import PART, Part, listed, new_run, part_name, read_parts, switch, write_parts
from fleetlake.streaming.control import DEFAULT_EVERY, has_entries, with_trigger

VEHICLE_TABLE = "gold_vehicle_minute_metrics"
FLEET_TABLE = "gold_fleet_minute_metrics"
DOUBLE_COLUMNS = ("avg_speed_mph", "max_speed_mph", "avg_speed_mph_fleet")
LOADS = "silver/telemetry_loads"
#: Between a stream's name and the number of a micro-batch.
STREAMED = "-batch-"
#: The part of rows without an event time.
NO_TIME = "none"


@dataclass(frozen=True)
class GoldTable:
    """A stored table: its folder and schema, the time its rows are stored by, and how it is built from ``source`` (silver if None)."""

    name: str
    schema: StructType
    time: str
    build: Callable[[DataFrame], DataFrame]
    source: GoldTable | None = None


VEHICLE_MINUTES = GoldTable("gold/vehicle_minute_metrics", VEHICLE_MINUTE_STATE, "minute_ts", metrics.vehicle_minute_state)
FLEET_MINUTES = GoldTable("gold/fleet_minute_metrics", FLEET_MINUTE, "minute_ts", metrics.fleet_minutes_from_state, VEHICLE_MINUTES)
MINUTES = (VEHICLE_MINUTES, FLEET_MINUTES)
VEHICLE_WINDOWS = GoldTable("gold/vehicle_window_metrics", VEHICLE_WINDOW, "window_start", metrics.vehicle_window_metrics)
FLEET_WINDOWS = GoldTable("gold/fleet_window_metrics", FLEET_WINDOW, "window_start", metrics.fleet_window_metrics)
APPROX_FLEET_WINDOWS = GoldTable("gold/approx_fleet_window_metrics", FLEET_WINDOW, "window_start", metrics.approx_fleet_window_metrics)


@dataclass(frozen=True)
class Serving:
    """Where the serving tables live, and how many connections a publish may open."""

    url: str
    properties: dict = field(default_factory=dict)
    max_connections: int = DEFAULT_CONNECTIONS
    doubles_as_text: bool = False


# Silver ------------------------------------------------------------------------

def event_period(time: str, lake: Lake) -> Column:
    """The part that a row belongs to: the first UTC hour of its period, as ``yyyy-MM-dd-HH``."""
    of_day = F.pmod(F.unix_micros(time), F.lit(MICROS["day"]))
    hour = F.lpad((F.floor(of_day / (MICROS["hour"] * lake.period_hours)) * lake.period_hours).cast("string"), 2, "0")
    return F.coalesce(F.concat(utc_date(time).cast("string"), F.lit("-"), hour), F.lit(NO_TIME))


def touched_periods(rows: DataFrame, lake: Lake) -> set[str]:
    """The periods that rows lie in: their number is bounded by the time span, not by the data."""
    return {r[0] for r in rows.select(event_period("event_ts", lake)).distinct().collect()}


def in_periods(silver: DataFrame, lake: Lake, periods: Collection[str] | None) -> DataFrame:
    """The rows of some periods (all if None); stored dates without one are not read."""
    if periods is None:
        return silver
    if DATE_PARTITION in silver.columns:
        silver = silver.filter(in_partitions(sorted({h[:-3] for h in periods if h != NO_TIME}) + [None] * (NO_TIME in periods)))
    return silver.filter(event_period("event_ts", lake).isin(sorted(periods)))


def _read_loads(spark: SparkSession, lake: Lake, loads: Sequence[Part]) -> DataFrame:
    dated = StructType([*SILVER.fields, StructField(DATE_PARTITION, DateType())])
    return read_parts(spark, lake, loads, dated).drop(PART)


def _silver(spark: SparkSession, lake: Lake, loads: Sequence[Part], periods: Collection[str] | None = None) -> DataFrame:
    """Streamed rows and the given loads, both stored by event date."""
    frames = [_read_loads(spark, lake, loads)] if loads else []
    if has_entries(spark, lake.silver):
        frames.append(spark.read.schema(SILVER).parquet(lake.silver))
    if not frames:
        raise FileNotFoundError(f"no silver under {lake.root}")
    return reduce(DataFrame.unionAll, [in_periods(f, lake, periods).select(*SILVER_COLUMNS) for f in frames])


def read_silver(spark: SparkSession, lake: Lake, periods: Collection[str] | None = None) -> DataFrame:
    """All silver of a lake, streamed or loaded, or that of some periods."""
    return _silver(spark, lake, listed(spark, lake, LOADS), periods)


def load_silver(spark: SparkSession, rows: DataFrame, lake: Lake, label: str, tables: Sequence[GoldTable] = ()) -> set[str]:
    """Store a batch of silver rows and bring gold ``tables`` up to date with it, in one step.

    A load with the same label replaces the earlier one, so a retry may bring other rows. Returns the periods that
    either attempt touches.
    """
    parts, run = listed(spark, lake), new_run()
    earlier = [p for p in parts if (p.table, p.part) == (LOADS, part_name(label))]
    others = [p for p in parts if p not in earlier]
    dated = rows.select(*SILVER_COLUMNS, utc_date("event_ts").alias(DATE_PARTITION), F.lit(label).alias(PART))
    new = write_parts(dated, lake, LOADS, run, [DATE_PARTITION], ["event_ts"])
    periods = touched_periods(_read_loads(spark, lake, earlier + new), lake) if tables else set()
    if periods:
        due = _due(others, tables, periods)
        silver = _silver(spark, lake, [p for p in others if p.table == LOADS] + new, due)
        others = _built(spark, silver, lake, others, tables, due)
    switch(spark, lake, others + new)
    return periods


def stream_silver(stream: DataFrame, lake: Lake, name: str, tables: Sequence[GoldTable] = (), every: str = DEFAULT_EVERY,
                  drain: bool = False) -> StreamingQuery:
    """Store a stream of silver rows, each micro-batch as a load of its own, and bring gold ``tables`` up to date with it.

    A micro-batch that is run again after a stop replaces its earlier attempt. ``compact_silver`` should run now and then.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        load_silver(batch.sparkSession, batch, lake, f"{part_name(name)}{STREAMED}{batch_id}", tables)

    return with_trigger(stream.writeStream.foreachBatch(load).option("checkpointLocation", lake.checkpoint(name)), every, drain).start()


def repair_silver(spark: SparkSession, records: DataFrame, ranges: DataFrame, lake: Lake) -> DataFrame:
    """Append the readings that the records of some offset ranges hold and silver does not; returns them as stored.

    Each repair is a load of its own, so running it again finds nothing missing and adds nothing.
    """
    missing = missing_readings(refine(decode_messages(in_offset_ranges(records, ranges))), read_silver(spark, lake))
    label = f"repair-{uuid.uuid4().hex[:12]}"
    load_silver(spark, missing, lake, label)
    return _read_loads(spark, lake, [p for p in listed(spark, lake, LOADS) if p.part == label]).select(*SILVER_COLUMNS)


def compact_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rewrite the loads of silver as one with few large files per event date; returns all loaded rows with their date.

    Each stream's newest micro-batch stays a load of its own, as the stream may have to run it again. Other loads can't be
    retried under their old labels afterwards.
    """
    parts, label = listed(spark, lake), f"compacted-{new_run()}"
    newest: dict[str, int] = {}
    for stream, _, batch in (p.part.rpartition(STREAMED) for p in parts if p.table == LOADS and STREAMED in p.part):
        newest[stream] = max(int(batch), newest.get(stream, 0))
    open_loads = {f"{stream}{STREAMED}{batch}" for stream, batch in newest.items()}
    old = [p for p in parts if p.table == LOADS and p.part not in open_loads]
    new = write_parts(_read_loads(spark, lake, old).withColumn(PART, F.lit(label)), lake, LOADS, new_run(), [DATE_PARTITION], ["event_ts"])
    kept = [p for p in parts if p not in old] + new
    switch(spark, lake, kept)
    return _read_loads(spark, lake, [p for p in kept if p.table == LOADS])


# Gold --------------------------------------------------------------------------

def _due(parts: Sequence[Part], tables: Sequence[GoldTable], periods: Collection[str] | None) -> Collection[str] | None:
    """The periods to aggregate: all (None) as long as one of the tables has no rows yet."""
    return periods if {t.name for t in tables} <= {p.table for p in parts} else None


def _built(spark: SparkSession, silver: DataFrame, lake: Lake, parts: Sequence[Part], tables: Sequence[GoldTable],
           periods: Collection[str] | None) -> list[Part]:
    """Write ``tables`` anew for some periods (all if None), and return ``parts`` with theirs in place of the old ones."""
    run, new = new_run(), {}
    for table in tables:
        source = silver if table.source is None else read_parts(spark, lake, new[table.source], table.source.schema)
        rows = table.build(source)
        new[table] = write_parts(rows.withColumn(PART, event_period(table.time, lake)), lake, table.name, run, sort_by=[table.time])
    names = {t.name for t in tables}
    kept = [p for p in parts if p.table not in names or (periods is not None and p.part not in periods)]
    return kept + [p for written in new.values() for p in written]


def update_gold(spark: SparkSession, silver: DataFrame, lake: Lake, periods: Collection[str] | None = None,
                tables: Sequence[GoldTable] = MINUTES) -> None:
    """Aggregate ``silver`` anew for some periods (all if None) and put the result in place, all tables at once."""
    parts = listed(spark, lake)
    due = _due(parts, tables, periods)
    switch(spark, lake, _built(spark, in_periods(silver, lake, due), lake, parts, tables, due))


def follow_silver(stream: DataFrame, silver: Callable[[], DataFrame], lake: Lake, tables: Sequence[GoldTable] = MINUTES,
                  every: str = DEFAULT_EVERY, drain: bool = False) -> StreamingQuery:
    """Keep gold tables current with a stream of stored silver, late readings included.

    The stream only says which periods have new readings; ``silver`` reads all that is stored of them. A micro-batch
    that is run again after a stop aggregates the same periods again.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        if periods := touched_periods(batch, lake):
            update_gold(batch.sparkSession, silver(), lake, periods, tables)

    name = "-".join(["gold", *[t.name.rpartition("/")[2] for t in tables]])
    return with_trigger(stream.writeStream.foreachBatch(update).option("checkpointLocation", lake.checkpoint(name)), every, drain).start()


def read_gold(spark: SparkSession, lake: Lake, table: GoldTable) -> DataFrame:
    return read_parts(spark, lake, listed(spark, lake, table.name), table.schema).drop(PART)


def read_vehicle_minutes(spark: SparkSession, lake: Lake) -> DataFrame:
    return metrics.vehicle_minutes_from_state(read_gold(spark, lake, VEHICLE_MINUTES)).select(*VEHICLE_MINUTE_COLUMNS)


def read_fleet_minutes(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_gold(spark, lake, FLEET_MINUTES).select(*FLEET_MINUTE_COLUMNS)


def refresh_gold(spark: SparkSession, silver: DataFrame, lake: Lake, serving: Serving | None = None) -> DataFrame:
    """Aggregate all of ``silver`` (see ``read_silver``), replace both gold tables and (optionally) both serving tables.

    Returns the vehicle-minute gold as written.
    """
    update_gold(spark, silver, lake)
    if serving is not None:
        publish_gold(spark, lake, serving)
    return read_vehicle_minutes(spark, lake)


def refresh_gold_incremental(spark: SparkSession, arrivals: DataFrame, lake: Lake, increment: int | str,
                             serving: Serving | None = None) -> DataFrame:
    """Add arrivals to silver and aggregate the periods they touch; the result equals a full refresh.

    ``increment`` names this load: a retry passes the same name and replaces the earlier attempt. Serving tables get the
    touched dates only.
    """
    periods = load_silver(spark, arrivals, lake, f"increment-{increment}", MINUTES)
    if serving is not None:
        publish_gold_changes(spark, lake, serving, periods)
    return read_vehicle_minutes(spark, lake)


# Serving -----------------------------------------------------------------------

def _served(spark: SparkSession, lake: Lake) -> list[tuple[str, DataFrame]]:
    return [(VEHICLE_TABLE, read_vehicle_minutes(spark, lake)), (FLEET_TABLE, read_fleet_minutes(spark, lake))]


def publish_gold(spark: SparkSession, lake: Lake, serving: Serving) -> None:
    """Replace both serving tables from the written gold files (no silver rescan).

    Tables are truncated and refilled, so their time indexes survive; the
    first publish creates them and their indexes.
    """
    for table, frame in _served(spark, lake):
        publish_jdbc(frame, serving.url, table, serving.properties, truncate=True,
                     max_connections=serving.max_connections, doubles_as_text=serving.doubles_as_text)
        ensure_time_index(spark, serving.url, table, "minute_ts", serving.properties)


def publish_gold_changes(spark: SparkSession, lake: Lake, serving: Serving, periods: Collection[str]) -> None:
    """Replace the rows of the dates that ``periods`` lie in, in both serving tables and one transaction."""
    dates = sorted({h[:-3] for h in periods if h != NO_TIME}) + [None] * (NO_TIME in periods)
    changes = {table: frame.filter(in_partitions(dates, utc_date("minute_ts"))) for table, frame in _served(spark, lake)}
    replace_rows(spark, changes, "minute_ts", dates, serving.url, serving.properties, serving.max_connections, serving.doubles_as_text)


def read_served_vehicle_minutes(spark: SparkSession, serving: Serving, parallelism: int = DEFAULT_CONNECTIONS) -> DataFrame:
    """The served vehicle-minute table, read in parallel ranges of minute_ts."""
    doubles = DOUBLE_COLUMNS if serving.doubles_as_text else ()
    df = read_jdbc(spark, serving.url, VEHICLE_TABLE, serving.properties, partition_column='"minute_ts"',
                   num_partitions=parallelism, double_columns=doubles)
    return df.select(*VEHICLE_MINUTE_COLUMNS)
