"""What became of every broker record, by partition and hour.

A producer that breaks, a partition that loses offsets or a replay that sends
readings again shows here before gold is trusted. Records are counted per key
within each hour first, so a key that holds a large share of all records (a
null event id, say) leaves one row per hour and partition. Gaps between offsets
are found in blocks of offsets, so a busy partition is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.times import hour_floor
from fleetlake.operators.cleaning import DEDUP_KEYS, parse_times
from fleetlake.operators.messages import expand_envelope, parse_messages

PLACE = ("topic", "partition", "hour_ts")
COUNTS = ("records", "undecodable", "refused", "repeated", "accepted", "missing_offsets")
OFFSET_BLOCK = 1_000_000


def record_outcomes(messages: DataFrame) -> DataFrame:
    """Per topic, partition and hour: records, and how many were undecodable, refused, repeated and accepted.

    A decoded record outside the silver ranges is refused. Of the others, the
    first by broker time, topic, partition and offset with its event id and
    time is accepted and the rest are repeated; nulls equal nulls.
    """
    parsed = parse_messages(messages, keep_raw=True).drop("raw_json").withColumn("broken", F.col("data").isNull())
    rows = parse_times(expand_envelope(parsed))
    battery, speed = F.col("payload.battery_percent"), F.col("payload.speed_mph")
    in_range = F.coalesce(battery.between(0, 100) & (speed >= 0), F.lit(False))
    outcome = F.when(F.col("broken"), "undecodable").when(~in_range, "refused").otherwise("kept")
    keys = [F.when(in_range, F.col(k)).alias(k) for k in DEDUP_KEYS]
    groups = rows.select("topic", "partition", hour_floor("broker_ts").alias("hour_ts"), "broker_ts", outcome.alias("outcome"), *keys) \
        .groupBy(*PLACE, "outcome", *DEDUP_KEYS).agg(F.count(F.lit(1)).alias("n"), F.min("broker_ts").alias("since"))
    first = F.row_number().over(Window.partitionBy("outcome", *DEDUP_KEYS).orderBy("since", "topic", "partition")) == 1
    kept = F.col("outcome") == "kept"
    accepted = F.when(kept & F.col("first"), 1).otherwise(0)
    return groups.withColumn("first", first).select(
        *PLACE,
        F.col("n").alias("records"),
        *[F.when(F.col("outcome") == o, F.col("n")).otherwise(0).alias(o) for o in ("undecodable", "refused")],
        (F.when(kept, F.col("n")).otherwise(0) - accepted).alias("repeated"),
        accepted.cast("long").alias("accepted"),
        F.lit(0).cast("long").alias("missing_offsets"),
    )


def missing_offsets(messages: DataFrame) -> DataFrame:
    """Offsets that a partition lacks below each record, in that record's hour; none lie before its first record."""
    part = ["topic", "partition"]
    block = F.floor(F.col("offset") / OFFSET_BLOCK).alias("block")
    rows = messages.select(*part, block, "offset", hour_floor("timestamp").alias("hour_ts"))
    before = F.lag("offset").over(Window.partitionBy(*part, "block").orderBy("offset"))
    blocks = rows.withColumn("before", before).groupBy(*PLACE, "block").agg(
        F.sum(F.greatest(F.col("offset") - F.col("before") - 1, F.lit(0))).alias("within"),
        F.min(F.when(F.col("before").isNull(), F.col("offset"))).alias("first"),
        F.max("offset").alias("last"))
    earlier = F.max("last").over(Window.partitionBy(*part).orderBy("block").rangeBetween(Window.unboundedPreceding, -1))
    missing = F.coalesce("within", F.lit(0)) + F.coalesce(F.col("first") - earlier - 1, F.lit(0))
    return blocks.select(*PLACE, *[F.lit(0).cast("long").alias(c) for c in COUNTS[:-1]], missing.alias("missing_offsets"))


def message_ledger(messages: DataFrame) -> DataFrame:
    """One row per topic, partition and UTC hour of broker time with records: their outcomes and the offsets missing."""
    both = record_outcomes(messages).unionByName(missing_offsets(messages))
    return both.groupBy(*PLACE).agg(*[F.sum(c).alias(c) for c in COUNTS])
