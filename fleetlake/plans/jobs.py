"""Jobs over a folder of tables, each in a fresh lake under the shared folder.

Streams follow the files of the stored table (the topic or the layer below)
and drain them with an ``availableNow`` trigger; the same stream functions run
continuously with a processing-time trigger in production. Each job returns
what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import active_vehicles, cleaning, dashboards, messages as wire
from fleetlake.plans import gold, merge, tables
from fleetlake.plans.batch import DAY_END, DAY_START
from fleetlake.plans.views import VEHICLE_DAILY_VIEW, VEHICLE_VS_FLEET, register_gold_views, save_table
from fleetlake.schemas import BRONZE, BRONZE_WITH_RAW, MESSAGE, SILVER
from fleetlake.session import new_run_dir, use_utc
from fleetlake.sources.jdbc import embedded_database, read_jdbc
from fleetlake.sources.lake import Lake, read_layer, read_table, replace_layer
from fleetlake.sources.topic import write_message_files
from fleetlake.streaming import ingest
from fleetlake.streaming.control import append_layer, run_to_end

#: Where the compared weeks begin, and where the last one ends.
WEEKS = ("2026-03-02T00:00:00Z", "2026-03-09T00:00:00Z", "2026-03-16T00:00:00Z")


def _lake(spark: SparkSession, name: str) -> Lake:
    use_utc(spark)
    return Lake(new_run_dir(spark, name))


def serving_for(spark: SparkSession, lake: Lake) -> gold.Serving:
    """The serving database named by ``fleetlake.serving.url``, with its settings.

    Without that setting a local session gets an in-process Derby database.
    """
    url = spark.conf.get("fleetlake.serving.url", None)
    if url:
        props = {k: spark.conf.get(f"fleetlake.serving.{k}") for k in ("driver", "user", "password")
                 if spark.conf.get(f"fleetlake.serving.{k}", None)}
        as_text = spark.conf.get("fleetlake.serving.doublesAsText", "false") == "true"
        return gold.Serving(url, props, doubles_as_text=as_text)
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set fleetlake.serving.url to the serving database")
    name = lake.root.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")
    url, props = embedded_database(spark, name, lake.root)
    return gold.Serving(url, props, doubles_as_text=True)


# Bronze and silver ------------------------------------------------------------

def ingest_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Stream every broker record into bronze; returns the bronze rows."""
    lake = _lake(spark, "ingest_bronze")
    records = tables.stream(spark, folder, "telemetry_messages", MESSAGE)
    run_to_end(ingest.ingest_bronze(records, lake, drain=True))
    return read_table(spark, lake.bronze, BRONZE)


def bronze_with_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze ingest that keeps the body text and the record coordinates."""
    lake = _lake(spark, "bronze_with_raw")
    records = tables.stream(spark, folder, "telemetry_messages", MESSAGE)
    run_to_end(ingest.ingest_bronze(records, lake, keep_raw=True, drain=True))
    return read_table(spark, lake.bronze, BRONZE_WITH_RAW)


def refine_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Stream bronze (nested folders) into default silver; returns the silver rows."""
    lake = _lake(spark, "refine_silver")
    run_to_end(ingest.refine_silver(spark, lake, source=tables.stream_path(folder, "telemetry_bronze"), drain=True))
    return read_layer(spark, lake.silver, SILVER)


def refine_silver_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Stream bronze into silver with required fields and watermarked deduplication."""
    lake = _lake(spark, "refine_silver_strict")
    run_to_end(ingest.refine_silver(spark, lake, source=tables.stream_path(folder, "telemetry_bronze"), strict=True, drain=True))
    return read_layer(spark, lake.silver, SILVER)


def dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the silver stream with a 10-minute watermark.

    Everything stored is one micro-batch, so how the table is cut into files changes nothing.
    """
    lake = _lake(spark, "dedup_stream")
    stream = tables.stream(spark, folder, "telemetry_silver", SILVER)
    q = append_layer(cleaning.dedup_stream(stream), lake.silver_dedup, lake.checkpoint("dedup"), drain=True)
    run_to_end(q)
    return read_table(spark, lake.silver_dedup, SILVER)


def backfill_silver_from_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the retained records in one batch and refine them straight to silver."""
    lake = _lake(spark, "backfill_silver")
    rows = cleaning.refine(wire.decode_messages(tables.messages(spark, folder)))
    gold.load_silver(spark, rows, lake, "backfill")
    return gold.read_silver(spark, lake)


def repair_silver_from_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Append the readings of one day's records that silver lost; returns the appended rows."""
    lake = _lake(spark, "repair_silver")
    gold.load_silver(spark, tables.silver(spark, folder), lake, "base")
    records = tables.messages(spark, folder)
    return gold.repair_silver(spark, records, wire.offset_ranges(records, DAY_START, DAY_END), lake)


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver as JSON-lines message files, for replay; returns the bodies as read back."""
    path = _lake(spark, "encode_messages").staging("bodies")
    write_message_files(wire.encode_messages(tables.silver(spark, folder)), path)
    return spark.read.text(path)


# Gold and serving -----------------------------------------------------------

def refresh_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Full gold refresh from silver into Parquet and the serving tables."""
    lake = _lake(spark, "refresh_gold")
    return gold.refresh_gold(spark, tables.silver(spark, folder), lake, serving_for(spark, lake))


def refresh_gold_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Gold after a full refresh of silver and an incremental one of the arrivals."""
    lake = _lake(spark, "refresh_gold_incremental")
    gold.load_silver(spark, tables.silver(spark, folder), lake, "base", gold.MINUTES)
    return gold.refresh_gold_incremental(spark, tables.arrivals(spark, folder), lake, increment=1)


def publish_gold_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Served gold after arrivals replaced only the dates they touch; returns the served vehicle table."""
    lake = _lake(spark, "publish_gold_changes")
    serving = serving_for(spark, lake)
    gold.load_silver(spark, tables.silver(spark, folder), lake, "base", gold.MINUTES)
    gold.publish_gold(spark, lake, serving)
    gold.refresh_gold_incremental(spark, tables.arrivals(spark, folder), lake, increment=1, serving=serving)
    return gold.read_served_vehicle_minutes(spark, serving)


def publish_gold_serving(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh and publish gold, then read the served vehicle table back."""
    lake = _lake(spark, "publish_gold")
    serving = serving_for(spark, lake)
    gold.refresh_gold(spark, tables.silver(spark, folder), lake, serving)
    doubles = gold.DOUBLE_COLUMNS if serving.doubles_as_text else ()
    served = read_jdbc(spark, serving.url, gold.VEHICLE_TABLE, serving.properties, double_columns=doubles)
    return served.select(*gold.VEHICLE_MINUTE_COLUMNS)


def read_served_gold(spark: SparkSession, folder: str) -> DataFrame:
    """The served vehicle table read back in parallel ranges of minute_ts."""
    lake = _lake(spark, "read_served_gold")
    serving = serving_for(spark, lake)
    gold.refresh_gold(spark, tables.silver(spark, folder), lake, serving)
    return gold.read_served_vehicle_minutes(spark, serving)


def gold_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Gold registered for SQL, with a derived daily view queried through it."""
    lake = _lake(spark, "gold_sql")
    gold.refresh_gold(spark, tables.silver(spark, folder), lake)
    register_gold_views(spark, lake)
    spark.sql(VEHICLE_DAILY_VIEW)
    return spark.sql("SELECT * FROM gold_vehicle_daily")


def week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    """Each vehicle's week against the week before, both read through the SQL function over gold."""
    lake = _lake(spark, "week_over_week")
    gold.refresh_gold(spark, tables.silver(spark, folder), lake)
    register_gold_views(spark, lake)
    before, after = (spark.sql("SELECT * FROM vehicle_minutes_between(CAST(:start AS TIMESTAMP), CAST(:end AS TIMESTAMP))", {"start": a, "end": b})
                     for a, b in zip(WEEKS, WEEKS[1:]))
    return dashboards.compare_weeks(before, after)


def active_vehicle_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles active each day and over the trailing week, and those new or back, from bitmaps stored with gold."""
    lake, silver = _lake(spark, "active_vehicle_trend"), tables.silver(spark, folder)
    numbers, daily = lake.gold("vehicle_numbers"), lake.gold("daily_vehicles")
    replace_layer(active_vehicles.number_vehicles(silver), numbers)
    replace_layer(active_vehicles.daily_vehicles(silver, read_table(spark, numbers)), daily)
    return active_vehicles.active_vehicle_trend(read_table(spark, daily))


def vehicle_vs_fleet_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each vehicle against the fleet, derived from gold in SQL and saved as a table."""
    lake = _lake(spark, "vehicle_vs_fleet")
    gold.refresh_gold(spark, tables.silver(spark, folder), lake)
    register_gold_views(spark, lake)
    return save_table(spark, VEHICLE_VS_FLEET, "vehicle_vs_fleet")


def merge_arrivals_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated silver stored, then the arrivals merged into it."""
    lake = _lake(spark, "merge_arrivals_dedup")
    merge.store_dedup(spark, tables.silver(spark, folder), lake)
    merge.merge_arrivals(spark, tables.arrivals(spark, folder), lake)
    return merge.read_dedup(spark, lake)
