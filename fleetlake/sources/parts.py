"""Tables replaced part by part, whose readers meet the old rows or the new ones.

A run writes its rows as new files, in one folder per part of a table (a stretch of
event time, or a load of silver). Which folders count is listed in a small table of
Spark's catalogue, one row per part. When all files of a run are written, that
table is pointed at its next list: one change of metadata, which replaces the
parts of all tables at once. A run that stops before it leaves everything as it
was, and a plan made earlier still finds its files. One job at a time may write
to a lake.

The list outlives a session where the catalogue does (a Hive metastore, say).
Folders no longer listed are left for a storage retention rule to remove.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from fleetlake.sources.lake import VEHICLE_FILTER, Lake, cluster_for_write
from fleetlake.streaming.control import has_entries, list_names

LISTED = "table string, part string, run string"
PART = "part"


class Part(NamedTuple):
    """A part of a table and the run that wrote it."""

    table: str
    part: str
    run: str


def list_name(lake: Lake) -> str:
    """The catalogue's name for a lake's list of parts."""
    return f"lake_parts_{hashlib.sha256(lake.root.encode()).hexdigest()[:16]}"


def _lists(lake: Lake) -> str:
    return f"{lake.root.rstrip('/')}/_parts"


def listed(spark: SparkSession, lake: Lake, table: str | None = None) -> list[Part]:
    """The parts that count, of one table or all."""
    if not spark.catalog.tableExists(list_name(lake)):
        if has_entries(spark, _lists(lake)):
            raise RuntimeError(f"{lake.root} was written with another catalogue, which lists its parts: use that one")
        return []
    spark.catalog.refreshTable(list_name(lake))  # another session, a stream's for one, may have switched it
    parts = [Part(*row) for row in spark.table(list_name(lake)).collect()]
    return [p for p in parts if table in (None, p.table)]


def new_run() -> str:
    return uuid.uuid4().hex[:12]


def part_name(text: str) -> str:
    """The text, if it can name a folder as it is."""
    if not re.fullmatch(r"[\w.-]+", text):
        raise ValueError(f"use letters, digits, dots and hyphens only, not {text!r}")
    return text


def write_parts(df: DataFrame, lake: Lake, table: str, run: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = (),
                gathered: bool = False) -> list[Part]:
    """Write rows as new files, by their column ``part``; readers don't see them before ``switch``.

    Rows that are ``gathered`` by part already, as those scanned from stored parts are, move to no other task.
    """
    path = f"{lake.root.rstrip('/')}/{table}/run={run}"
    columns = [PART, *partition_by]
    laid_out = df.sortWithinPartitions(*columns, *sort_by) if gathered else cluster_for_write(df, columns, sort_by)
    laid_out.write.options(**VEHICLE_FILTER).partitionBy(*columns).parquet(path)
    names = [n for n in list_names(df.sparkSession, path) if n.startswith(f"{PART}=")]
    return [Part(table, n.partition("=")[2], run) for n in names]


def switch(spark: SparkSession, lake: Lake, parts: Iterable[Part]) -> None:
    """Make these the parts that count, in one step."""
    path, name = f"{_lists(lake)}/{new_run()}", list_name(lake)
    spark.createDataFrame(list(parts), LISTED).coalesce(1).write.parquet(path)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    else:
        spark.sql(f"CREATE TABLE {name} ({LISTED}) USING parquet LOCATION '{path}'")


def read_parts(spark: SparkSession, lake: Lake, parts: Sequence[Part], schema: StructType) -> DataFrame:
    """The rows of some parts of one table, and their ``part``; no other folder is listed."""
    schema = StructType([*schema.fields, StructField(PART, StringType())])
    if not parts:
        return spark.createDataFrame([], schema)
    root = f"{lake.root.rstrip('/')}/{parts[0].table}"
    return spark.read.schema(schema).option("basePath", root).parquet(*[f"{root}/run={p.run}/{PART}={p.part}" for p in parts]).drop("run")
