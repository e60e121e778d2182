"""Upsert newly arrived silver rows into the deduplicated silver table.

The table is stored by UTC event date; its key (event id, event time) never
spans two dates. A merge deduplicates the arrivals among themselves and
looks each one up among the stored rows of the dates they touch:

- a key the table does not hold yet is appended, as new files of its date;
- a key whose stored row ranks first (an earlier or equal receipt) is left
  alone, so a redelivery never replaces the first-received copy;
- a key whose arrival ranks ahead of the stored row replaces it. Only the
  dates holding such keys are rewritten.

Of the stored rows only hashes of their keys are shuffled. Rows whose keys arrive
again, or are replaced, are few; they are found where the table is scanned, and a
rewritten date stays in the order it is stored in. All changes take effect together once they are written (see ``sources.parts``), and
rerunning a merge finds every key settled and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.times import utc_date
from fleetlake.operators.cleaning import DEDUP_KEYS, dedup_events
from fleetlake.schemas import SILVER, SILVER_COLUMNS
from fleetlake.session import ensure_lineage_dir
from fleetlake.sources.lake import Lake
from fleetlake.sources.parts import PART, Part, listed, new_run, read_parts, switch, write_parts

DEDUP = "silver/telemetry_dedup"
NO_DATE = "none"
#: So many keys are sent to every task, some 50 MB; more are joined by a shuffle of the stored rows.
FEW_KEYS = 500_000

# The first-received order of cleaning.first_received_order, column by column.
RANK_COLUMNS = ("ingest_ts", "vehicle_id", "source", "battery_percent", "speed_mph", "odometer_miles")


def _rank_key(prefix: str) -> Column:
    """A struct that compares like the first-received order: nulls after values.

    Each column is preceded by its null flag (false before true); Spark
    compares structs field by field, NaN above every number.
    """
    fields = []
    for c in RANK_COLUMNS:
        col = F.col(f"{prefix}{c}")
        fields += [col.isNull(), col]
    return F.struct(*fields)


def _dated(rows: DataFrame) -> DataFrame:
    """The rows with the part they are stored in: their UTC event date."""
    return rows.withColumn(PART, F.coalesce(utc_date("event_ts").cast("string"), F.lit(NO_DATE)))


def _write(rows: DataFrame, lake: Lake, gathered: bool = False) -> list[Part]:
    return write_parts(_dated(rows), lake, DEDUP, new_run(), sort_by=["event_ts"], gathered=gathered)


def _with_keys(stored: DataFrame, keys: DataFrame, few: bool, how: str) -> DataFrame:
    """The stored rows whose key is among ``keys`` (``left_semi``) or isn't (``left_anti``)."""
    keys = keys.select(*[F.col(k).alias(f"k_{k}") for k in DEDUP_KEYS])
    on = [F.col(k).eqNullSafe(F.col(f"k_{k}")) for k in DEDUP_KEYS]
    return stored.join(F.broadcast(keys) if few else keys, on[0] & on[1], how)


def store_dedup(spark: SparkSession, silver: DataFrame, lake: Lake) -> None:
    """Replace the deduplicated silver table by that of ``silver``."""
    others = [p for p in listed(spark, lake) if p.table != DEDUP]
    switch(spark, lake, others + _write(dedup_events(silver), lake))


def stored_copies(arrivals: DataFrame, stored: DataFrame) -> DataFrame:
    """The stored rows whose keys are among the arrivals."""
    key = F.xxhash64(*DEDUP_KEYS)
    hashes = stored.select(key.alias("_hash")).hint("merge")  # they grow with the table, so they are never broadcast
    again = arrivals.select(*DEDUP_KEYS, key.alias("_key")).join(hashes, F.col("_key") == F.col("_hash"), "left_semi")
    again = again.select(*DEDUP_KEYS).distinct().checkpoint()
    return _with_keys(stored, again, again.count() <= FEW_KEYS, "left_semi")


def settle_arrivals(arrivals: DataFrame, stored: DataFrame) -> DataFrame:
    """The deduplicated arrivals that change the ``stored`` table, with a ``replaces`` flag.

    ``replaces`` is false for a new key and true for an arrival that ranks
    ahead of the stored row of its key. Arrivals the table already settles
    are dropped.
    """
    held = stored.select(*[F.col(c).alias(f"s_{c}") for c in SILVER_COLUMNS], F.lit(True).alias("_stored"))
    on = [F.col(k).eqNullSafe(F.col(f"s_{k}")) for k in DEDUP_KEYS]
    joined = dedup_events(arrivals.select(*SILVER_COLUMNS)).join(held, on[0] & on[1], "left")
    new_key = F.col("_stored").isNull()
    ahead = _rank_key("") < _rank_key("s_")
    return joined.filter(new_key | ahead).select(*SILVER_COLUMNS, (~new_key).alias("replaces"))


def merge_arrivals(spark: SparkSession, arrivals: DataFrame, lake: Lake) -> None:
    """Fold ``arrivals`` into the stored deduplicated table."""
    parts = listed(spark, lake)
    # Event dates are bounded by the time span, not by the data volume.
    dates = {r[0] for r in _dated(arrivals).select(PART).distinct().collect()}
    touched = [p for p in parts if p.table == DEDUP and p.part in dates]
    ensure_lineage_dir(spark)
    copies = stored_copies(arrivals, read_parts(spark, lake, touched, SILVER))
    changes = _dated(settle_arrivals(arrivals, copies)).checkpoint()
    replacing = changes.filter("replaces")
    rewritten = {r[PART]: r["count"] for r in replacing.groupBy(PART).count().collect()}
    old = [p for p in touched if p.part in rewritten]
    new = _write(changes.select(*SILVER_COLUMNS), lake)
    if old:
        few = sum(rewritten.values()) <= FEW_KEYS
        new += _write(_with_keys(read_parts(spark, lake, old, SILVER), replacing, few, "left_anti"), lake, gathered=few)
    switch(spark, lake, [p for p in parts if p not in old] + new)


def read_dedup(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_parts(spark, lake, listed(spark, lake, DEDUP), SILVER).select(*SILVER_COLUMNS)
