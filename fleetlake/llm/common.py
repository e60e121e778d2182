"""Helpers the corpus operators share: word patterns, let-bindings, run tables, row numbers."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.session import new_run_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def word_count(text: Column) -> Column:
    """Number of words (long); null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words(text: Column) -> Column:
    """The words of a text in order; null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def find_package(spark: SparkSession) -> None:
    """Let Python workers import this library from where it lies, wherever the session was started.

    Workers on other machines need it installed or sent with ``--py-files``.
    """
    here, env = str(Path(__file__).parents[2]), spark.sparkContext.environment
    if here not in env.get("PYTHONPATH", "").split(os.pathsep):
        env["PYTHONPATH"] = os.pathsep.join(filter(None, [env.get("PYTHONPATH"), here]))


def map_arrow(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow`` whose workers can import this library."""
    find_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def written(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet under the shared run folder and read it back.

    This cuts the lineage: a lost executor costs at most the tasks it ran, and
    later steps read the stored rows instead of computing them again.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``, the 0-based place of each row in the given order, without a one-task sort.

    Rows are dealt to tasks by range; only the row count of each range is
    collected, so the driver holds one number per partition.
    """
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ranged = written(ranged, "ranges")
    counts = {r["_range"]: r["count"] for r in ranged.groupBy("_range").count().collect()}
    start, total = [F.lit(-1), F.lit(0)], 0
    for part in sorted(counts):
        start += [F.lit(part), F.lit(total)]
        total += counts[part]
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    return ranged.withColumn(name, (place + F.element_at(F.create_map(*start), F.col("_range"))).cast("long")).drop("_range")
