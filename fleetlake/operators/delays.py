"""How late readings arrive, as exact quantiles per source.

Delays are counted in two steps, so that no task holds the delays of a whole
source: first per second, to find the second that holds each quantile, then
per microsecond within those seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERCENTS = (50, 95, 99)
SECOND = 1_000_000


def arrival_delay(silver: DataFrame, wait_seconds: int = 600) -> DataFrame:
    """Per source: readings, quantiles and maximum of ``ingest_ts - event_ts``, and readings later than ``wait_seconds``.

    A quantile is the smallest delay that at least so many per cent of the
    readings don't exceed. Readings without one of the times are left out;
    delays may be negative; a null source is a source of its own.
    """
    timed = silver.filter(F.col("event_ts").isNotNull() & F.col("ingest_ts").isNotNull())
    delay = F.unix_micros("ingest_ts") - F.unix_micros("event_ts")
    delays = timed.groupBy("source", delay.alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    delays = delays.withColumn("second", F.floor(F.col("delay") / SECOND))

    seconds = delays.groupBy("source", "second").agg(F.sum("n").alias("n"))
    source = Window.partitionBy("source")
    upto = F.sum("n").over(source.orderBy("second").rowsBetween(Window.unboundedPreceding, 0))
    placed = seconds.select("source", "second", upto.alias("upto"), (upto - F.col("n")).alias("before"), F.sum("n").over(source).alias("total"))
    ranks = F.array(*[F.struct(F.lit(p).alias("percent"), F.expr(f"(total * {p} + 99) div 100").alias("rank")) for p in PERCENTS])
    holding = placed.select("*", F.inline(ranks)).filter((F.col("before") < F.col("rank")) & (F.col("rank") <= F.col("upto")))
    holding = holding.select(F.col("source").alias("of"), F.col("second").alias("at"), "percent", (F.col("rank") - F.col("before")).alias("rest"))

    inside = delays.join(holding, F.col("source").eqNullSafe(F.col("of")) & (F.col("second") == F.col("at")))
    reached = F.sum("n").over(Window.partitionBy("of", "percent").orderBy("delay").rowsBetween(Window.unboundedPreceding, 0))
    inside = inside.select("of", "percent", "delay", (reached >= F.col("rest")).alias("reached")).filter("reached")
    quantiles = inside.groupBy("of").agg(
        *[(F.min(F.when(F.col("percent") == p, F.col("delay"))) / SECOND).alias(f"p{p}_seconds") for p in PERCENTS])

    totals = delays.groupBy("source").agg(
        F.sum("n").alias("readings"),
        (F.max("delay") / SECOND).alias("max_seconds"),
        F.sum(F.when(F.col("delay") > wait_seconds * SECOND, F.col("n")).otherwise(0)).alias("late"),
    )
    return totals.join(quantiles, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "readings", *[f"p{p}_seconds" for p in PERCENTS], "max_seconds", F.col("late").alias(f"over_{wait_seconds // 60}_minutes"))
