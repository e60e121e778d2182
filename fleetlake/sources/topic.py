"""The telemetry topic: subscribe to it, read a retained range, publish to it.

The broker connector is not part of this library: these functions need the
Spark Kafka connector on the classpath. A stored table of records with the
same columns (``key``, ``value``, ``topic``, ``partition``, ``offset``,
``timestamp``, ``timestampType``), read as a file stream, serves as a stand-in.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
#: An ending offset that stands for the partition's end.
LATEST = -1


def topic_options(servers: str, topic: str, starting: str = "earliest",
                  fail_on_data_loss: bool = True, max_offsets: int | None = None) -> dict[str, str]:
    """Subscription options: one topic, from ``starting``, failing on lost offsets.

    Skipping lost offsets would hide data loss, so it has to be asked for.
    No rate cap unless ``max_offsets`` is given.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets is not None:
        opts["maxOffsetsPerTrigger"] = str(max_offsets)
    return opts


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
               fail_on_data_loss: bool = True, max_offsets: int | None = None) -> DataFrame:
    """Subscribe to the topic as a stream of broker records."""
    opts = topic_options(servers, topic, starting, fail_on_data_loss, max_offsets)
    return spark.readStream.format("kafka").options(**opts).load()


def read_topic_range(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
                     ending: str = "latest") -> DataFrame:
    """A retained offset range of the topic as a batch, for backfills."""
    opts = topic_options(servers, topic, starting)
    opts.pop("failOnDataLoss")
    opts["endingOffsets"] = ending
    return spark.read.format("kafka").options(**opts).load()


def offset_range_options(servers: str, ranges: Iterable[tuple[str, int, int, int | None]]) -> dict[str, str]:
    """Options to read (topic, partition, first, stop) ranges, one per partition; ``stop`` is excluded, None reads to the end.

    Only the named partitions are read. An offset that the broker no longer holds fails the read.
    """
    parts: dict[str, list[int]] = {}
    first: dict[str, dict[str, int]] = {}
    stop: dict[str, dict[str, int]] = {}
    for topic, partition, start, end in ranges:
        if str(partition) in first.setdefault(topic, {}):
            raise ValueError(f"two ranges for partition {partition} of {topic}")
        parts.setdefault(topic, []).append(partition)
        first[topic][str(partition)] = start
        stop.setdefault(topic, {})[str(partition)] = LATEST if end is None else end
    if not parts:
        raise ValueError("no offset ranges to read")
    return {"kafka.bootstrap.servers": servers, "assign": json.dumps(parts), "startingOffsets": json.dumps(first),
            "endingOffsets": json.dumps(stop), "failOnDataLoss": "true"}


def time_range_options(servers: str, topic: str, start: datetime, end: datetime) -> dict[str, str]:
    """Options to read every partition from its first record at ``start`` to its first at ``end``, by broker time.

    A partition without a record from ``start`` on is read from its end, so it gives nothing.
    """
    def millis(t: datetime) -> str:  # the broker's clock has whole milliseconds
        if t.tzinfo is None:
            raise ValueError("give times with a time zone")
        return str(-((EPOCH - t) // timedelta(milliseconds=1)))

    return {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingTimestamp": millis(start), "endingTimestamp": millis(end),
            "startingOffsetsByTimestampStrategy": "latest", "failOnDataLoss": "true"}


def read_offset_ranges(spark: SparkSession, servers: str, ranges: DataFrame) -> DataFrame:
    """The broker's records within ``ranges`` (topic, partition, first, stop: one row per partition), to repair or replay them."""
    rows = [tuple(r) for r in ranges.select("topic", "partition", "first", "stop").collect()]
    return spark.read.format("kafka").options(**offset_range_options(servers, rows)).load()


def read_time_range(spark: SparkSession, servers: str, topic: str, start: datetime, end: datetime) -> DataFrame:
    """The broker's records of a stretch of broker time."""
    return spark.read.format("kafka").options(**time_range_options(servers, topic, start, end)).load()


def publish_messages(bodies: DataFrame, servers: str, topic: str) -> None:
    """Send text bodies (column ``value``) to the topic."""
    bodies.select("value").write.format("kafka").option("kafka.bootstrap.servers", servers) \
        .option("topic", topic).save()


def write_message_files(bodies: DataFrame, path: str) -> None:
    """Write text bodies as JSON-lines files into a new folder, for replay without a broker.

    An existing folder is refused rather than replaced.
    """
    bodies.select("value").write.mode("errorifexists").text(path)
