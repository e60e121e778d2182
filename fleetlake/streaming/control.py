"""Triggers, pacing and restart safety for the file-sink streams.

A file sink skips batch numbers it has already committed, so a stream that
restarts with an empty checkpoint on a used sink silently drops its first
batches. ``guard_checkpoint`` refuses that state instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

DEFAULT_EVERY = "5 seconds"


def with_trigger(writer: DataStreamWriter, every: str = DEFAULT_EVERY, drain: bool = False) -> DataStreamWriter:
    """A micro-batch every ``every``; with ``drain`` process what is there, then stop."""
    return writer.trigger(availableNow=True) if drain else writer.trigger(processingTime=every)


def paced_files(reader: DataStreamReader, max_files: int | None = None,
                latest_first: bool = False) -> DataStreamReader:
    """Cap the files per batch and choose their order; the set of rows is the same."""
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if latest_first:
        reader = reader.option("latestFirst", "true")
    return reader


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def has_entries(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder with at least one entry."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and len(fs.listStatus(p)) > 0


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of folder ``path`` (none if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def make_dir(spark: SparkSession, path: str) -> None:
    """Create folder ``path`` (and its parents); an existing folder is kept."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def guard_checkpoint(spark: SparkSession, sink: str, checkpoint: str) -> None:
    """Refuse to start a file-sink stream with an empty checkpoint on a used sink."""
    used_sink = has_entries(spark, f"{sink.rstrip('/')}/_spark_metadata")
    known = has_entries(spark, f"{checkpoint.rstrip('/')}/offsets")
    if used_sink and not known:
        raise RuntimeError(
            f"sink {sink} already holds committed batches but checkpoint {checkpoint} is empty; "
            "restarting would skip or repeat rows. Restore the checkpoint or use a new sink."
        )


def append_layer(stream: DataFrame, path: str, checkpoint: str, every: str = DEFAULT_EVERY,
                 drain: bool = False, partition_by: tuple[str, ...] = (),
                 query_name: str | None = None) -> StreamingQuery:
    """Append each micro-batch to a Parquet folder, exactly once through the checkpoint."""
    guard_checkpoint(stream.sparkSession, path, checkpoint)
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, every, drain).start(path)


def resume_stream(stream: DataFrame, path: str, checkpoint: str, every: str = DEFAULT_EVERY,
                  drain: bool = False) -> StreamingQuery:
    """Continue appending ``stream`` to ``path`` after a stop, from ``checkpoint``.

    The checkpoint's offsets and the sink's commit log make the restart
    exactly-once: committed batches are not written again and nothing read
    is lost. The checkpoint must be the one the stream last ran with; an
    empty checkpoint on a used sink is refused.
    """
    if has_entries(stream.sparkSession, path) and not has_entries(stream.sparkSession, f"{checkpoint.rstrip('/')}/offsets"):
        raise RuntimeError(f"cannot resume into {path}: checkpoint {checkpoint} holds no progress")
    return append_layer(stream, path, checkpoint, every=every, drain=drain)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a draining query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")
    return query
