"""The Parquet lake: its folder layout, scans and writes.

Silver is stored by UTC event date, with null times in a partition of their
own, so readers prune by date. Rows are sorted by time within files, so Parquet
statistics skip row groups for time-range filters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.functions.times import utc_date

DATE_PARTITION = "event_date"
#: Parquet settings for tables that are searched for single vehicles. Files are sorted by time, so every row group spans nearly
#: all ids and its bounds skip nothing; a Bloom filter does. It takes the smallest size that fits the row group's ids.
VEHICLE_FILTER = {"parquet.bloom.filter.enabled#vehicle_id": "true", "parquet.bloom.filter.adaptive.enabled": "true"}


@dataclass(frozen=True)
class Lake:
    """Every path of one lake, derived from a single root.

    Gold is replaced in periods of ``period_hours`` (a divisor of 24, fixed for a lake's life). Short ones suit large fleets:
    a late reading rewrites less. Long ones keep files large.
    """

    root: str
    period_hours: int = 24

    def _p(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def bronze(self) -> str:
        return self._p("bronze", "telemetry_raw")

    @property
    def silver(self) -> str:
        return self._p("silver", "telemetry_clean")

    @property
    def silver_dedup(self) -> str:
        return self._p("silver", "telemetry_dedup")

    def gold(self, name: str) -> str:
        return self._p("gold", name)

    def checkpoint(self, name: str) -> str:
        return self._p("_checkpoints", name)

    def staging(self, name: str) -> str:
        return self._p("_staging", name)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Scan a Parquet table or folder; a given schema skips inference."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_layer(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Scan the whole history of a layer, subfolders included."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def with_event_date(df: DataFrame, time_col: str) -> DataFrame:
    """Add the storage partition: the UTC date of ``time_col`` (null stays null)."""
    return df.withColumn(DATE_PARTITION, utc_date(time_col))


def cluster_for_write(df: DataFrame, partition_by: Sequence[str] = (),
                      sort_by: Sequence[str] = ()) -> DataFrame:
    """Lay ``df`` out for a partitioned write: few, full files per partition.

    Written straight from a shuffle, every task would write one file per
    partition value it holds (tasks times dates files). A rebalance on the
    partition columns sends each value to its own tasks; adaptive execution
    splits a large value (a busy day, or the null-time partition) into
    advisory-size pieces and merges small ones. Rows are then sorted within
    each file, so Parquet statistics let time filters skip row groups.
    """
    out = df.hint("rebalance", *partition_by) if partition_by else df
    return out.sortWithinPartitions(*partition_by, *sort_by) if (partition_by or sort_by) else out


def replace_layer(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  sort_by: Sequence[str] = ()) -> None:
    """Replace a whole table with ``df``, whatever the session's partition overwrite mode is."""
    writer = cluster_for_write(df, partition_by, sort_by).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def in_partitions(values: list, col: Column | str = DATE_PARTITION) -> Column:
    """True for rows whose ``col`` is one of ``values``; a None value matches null."""
    col = F.col(col) if isinstance(col, str) else col
    known = [v for v in values if v is not None]
    cond = col.isin(known) if known else F.lit(False)
    if any(v is None for v in values):
        cond = cond | col.isNull()
    return cond
