"""Readers for the telemetry tables of a folder, with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.schemas import BRONZE, MESSAGE, SILVER
from fleetlake.session import use_utc
from fleetlake.sources.lake import read_table
from fleetlake.streaming.ingest import read_layer_stream


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """A stored table's path for a streaming reader, which takes a single file only as a pattern."""
    return f"{folder.rstrip('/')}/{name}[.]parquet"


def stream(spark: SparkSession, folder: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """Follow a stored table's files as a stream, oldest first, at most ``max_files`` in a micro-batch."""
    use_utc(spark)
    return read_layer_stream(spark, stream_path(folder, name), schema, max_files=max_files)


def messages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, table_path(folder, "telemetry_messages"), MESSAGE)


def bronze(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, table_path(folder, "telemetry_bronze"), BRONZE)


def silver(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, table_path(folder, "telemetry_silver"), SILVER)


def arrivals(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, table_path(folder, "silver_arrivals"), SILVER)
