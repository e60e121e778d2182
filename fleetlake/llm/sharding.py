"""Deal rows into shards that all hold the same mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked. A row's
fractional rank, its rank over the size of its source, says how far down its
source it stands. Sorted by that, the sources interleave in proportion, and the
sorted rows are cut into shards of equal row counts: each shard holds every
source's share, to within a few rows.

Ranks come from sorted ranges of rows, so a source may be larger than any task.
A null source is a source of its own. Equal rows share a place in the shuffle
and may stand in different shards. Reruns give the same shards. An empty table
gives an empty result; with fewer rows than shards some shards stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import numbered, written


def interleaved(rows: DataFrame, shards: int, source: str = "source", seed: int = 0) -> DataFrame:
    """The rows with ``shard`` (from 0) and ``slot``, their place in the shard (from 0, without gaps).

    ``rows`` are moved twice: leave out columns that aren't needed, and join them later by key.
    """
    carried = [c for c in rows.columns if c not in ("shard", "slot")]
    # equal rows are told apart by a draw, or a range of them would have no end
    shuffled = rows.select(F.struct(*carried).alias("row"), F.col(source).alias("source"), F.rand(seed).alias("draw"))
    shuffled = shuffled.withColumn("hash", F.xxhash64(F.lit(seed), "row"))
    by_hash = [F.col("source"), F.col("hash"), F.col("draw")]
    placed = written(numbered(shuffled, by_hash, "place"), "ranked")
    sources = placed.groupBy(F.col("source").alias("_source")).agg(F.min("place").alias("first"), F.count("*").alias("size"))
    # each source starts at an offset of its own, so small sources don't meet in the middle
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / (1 << 20)
    ranked = placed.join(sources, F.col("source").eqNullSafe(F.col("_source")))
    ranked = ranked.withColumn("rank", (F.col("place") - F.col("first") + offset) / F.col("size"))
    total = placed.count()
    dealt = numbered(ranked.select("row", "source", "hash", "draw", "rank"), [F.col("rank"), *by_hash], "place")
    start = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    dealt = dealt.withColumn("shard", F.expr(f"int(place * {shards} div {max(total, 1)})"))
    return dealt.select("row.*", "shard", (F.col("place") - start).alias("slot"))


def write_shards(dealt: DataFrame, path: str) -> None:
    """Write shards as Parquet folders ``shard=N``, rows in the order of their slots."""
    dealt.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
