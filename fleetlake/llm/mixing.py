"""Mix the sources of a corpus to target weights by repeating whole documents.

Every source gets a share of the words of the mix by its weight. A document is
emitted ``floor(rate)`` times, plus once more with the probability of the
remaining fraction, where ``rate`` is its source's target over its size.

The extra copy is a draw from a hash of the document's key and a seed. Each
source tries a fixed number of seeds and keeps the one whose draws come
closest to the target, so a few very long documents can't pull a small source
far off. Reruns give the same mix.

Null text counts as no words; a null source is a source of its own; rows with
equal keys and sizes share their draw. An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import numbered, word_count, written


@dataclass(frozen=True)
class Mix:
    """weights: given to the sources in order, repeating; share: words of the mix over words of
    the corpus; max_rate: most repetitions of a source; seeds: draws to choose from."""

    weights: Sequence[float] = (3.0, 1.0, 2.0)
    share: float = 1.5
    max_rate: float = 2.0
    seeds: int = 32


def source_targets(sizes: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """Add ``target`` words to a table of (source, source_size).

    Sources are weighed in code-point order, null last. A target stops at
    ``max_rate`` times the source's size, and the excess goes to the others
    by weight until no target is above its limit. Each pass only sums the
    table of sources, which stays distributed.
    """
    placed = numbered(sizes, [F.col("source").asc_nulls_last()], "_place")
    by_place = F.array(*[F.lit(float(w)) for w in mix.weights])
    weight = F.get(by_place, (F.col("_place") % len(mix.weights)).cast("int"))
    placed = written(placed.withColumn("_weight", weight).drop("_place"), "sources")
    most = F.col("source_size") * mix.max_rate
    wanted = mix.share * (placed.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        above = F.col("_weight") * F.lit(level) >= most
        held = placed.agg(F.coalesce(F.sum(F.when(above, most)), F.lit(0.0)), F.sum(F.when(~above, F.col("_weight"))),
                          F.count_if(above)).first()
        if held[2] == full or not held[1]:
            break
        level, full = max(0.0, wanted - held[0]) / held[1], held[2]
    if held[1] is None:  # every source is at its limit
        level = float("inf")
    return placed.withColumn("target", F.least(most, F.when(most > 0, F.col("_weight") * F.lit(level)).otherwise(0.0))
                             ).drop("_weight")


def _draw(key: Column, size: Column, seed: Column) -> Column:
    """A number in [0, 1) from a hash."""
    return F.shiftrightunsigned(F.xxhash64(key, size, seed), 11) / F.lit(float(1 << 53))


def mixing_rates(sized: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """Per source of (key, source, size) rows: source_size, target, rate and the seed of its draws."""
    sources = written(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    targets = source_targets(sources, mix)
    targets = written(targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)),
                      "targets")
    fraction = F.col("rate") - F.floor("rate")
    joined = _with_source(sized, targets)
    taken = [F.sum(F.when(_draw(F.col("key"), F.col("size"), F.lit(k)) < fraction, F.col("size")).otherwise(0)).alias(f"_{k}")
             for k in range(mix.seeds)]
    drawn = joined.groupBy("source", "source_size", "target", "rate").agg(*taken)
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"_{k}") - wanted), F.lit(k).alias("seed")) for k in range(mix.seeds)]))
    return written(drawn.select("source", "source_size", "target", "rate", best["seed"].alias("seed")), "rates")


def _with_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """Join rows to the table of their sources; adaptive execution broadcasts it if small, else splits a hot source."""
    other = per_source.withColumnRenamed("source", "_source")
    return rows.join(other, rows["source"].eqNullSafe(other["_source"])).drop("_source")


def copies() -> Column:
    """How often a row with key, size, rate and seed is emitted."""
    extra = _draw(F.col("key"), F.col("size"), F.col("seed")) < F.col("rate") - F.floor("rate")
    return (F.floor("rate") + extra.cast("int")).cast("int")


def mixed_sizes(docs: DataFrame, mix: Mix = Mix(), key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Each document's key, source, size, source_size, target and copies, without its text."""
    sized = written(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")), "sizes")
    return _with_source(sized, mixing_rates(sized, mix)).select("key", "source", "size", "source_size", "target", copies().alias("copies"))


def mix_documents(docs: DataFrame, mix: Mix = Mix(), key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, with their own columns."""
    named = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    sized = written(named.select("key", "source", "size"), "sizes")
    taken = _with_source(named, mixing_rates(sized, mix)).withColumn("copies", copies()).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
