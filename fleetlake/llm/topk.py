"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to integers. The index of a block of rows holds, for each
dimension, one bitmap per bit of the values: bit ``b`` of every row side by
side. A query's scores are sums of shifted slices, added with AND and XOR over
whole bitmaps, so they come out bit-sliced as well. The top rows are then picked
from the most significant slice downward; rows tied at the boundary are
resolved by id, and every returned score is exact.

All rows are indexed. Queries go through in blocks of a bounded size, each sent
to the rows' tasks; a task returns at most k rows per query, and a last
grouping keeps the best k.

Vectors that are null, empty or hold a null, NaN or infinite component take no
part. A vector shorter than the longest query counts as padded with zeros.
Repeated ids are rows of their own; a query never finds rows with its own id.
Ties go to the smaller id. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.common import map_arrow

#: Rows of one index block; bitmap words worked on at once, to stay in the CPU's cache.
BLOCK_ROWS, CACHE_WORDS = 1 << 16, 1 << 14
#: Queries sent to the tasks at once.
QUERY_BLOCK = 4096
FOUND = "query_id long, vec_id long, score long"


def quantised(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component; null for vectors that take no part."""
    x = F.transform(vector, lambda v: v.cast("double"))
    sound = (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(sound, F.transform(x, lambda v: F.floor(v * scale)))


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Rows of integers, cut or padded with zeros to ``width``."""
    lengths = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width), np.int64)
    inside = np.arange(lengths.max(initial=0)) < lengths[:, None]
    full = np.zeros(inside.shape, np.int64)
    full[inside] = flat
    keep = min(width, full.shape[1])
    out[:, :keep] = full[:, :keep]
    return out


def _bitmap(bits: np.ndarray) -> np.ndarray:
    """Pack a boolean array along its last axis into 64-bit words, row 0 in the lowest bit."""
    packed = np.packbits(bits, axis=-1, bitorder="little")
    short = -packed.shape[-1] % 8
    return np.ascontiguousarray(np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, short)])).view(np.uint64)


class BitSlicedIndex:
    """Bitmaps of the bits of each dimension, over rows in order of their ids."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.values = ids[order], values[order]
        self.low = self.values.min(axis=0)
        shifted = self.values - self.low
        self.bits = [int(x).bit_length() for x in shifted.max(axis=0)]
        self.slices = [[_bitmap((shifted[:, d] >> b) & 1 == 1) for b in range(n)] for d, n in enumerate(self.bits)]
        self.rows = _bitmap(np.ones(len(ids), bool))

    def scores(self, queries: np.ndarray) -> list[np.ndarray]:
        """Slices, least significant first, of each query's scores, raised by a constant per query.

        Weights below zero are turned round: -w * v is w * (most - v) less a constant, and most - v
        is v with its bits flipped.
        """
        total: list[np.ndarray] = []
        shape = (len(queries), len(self.rows))
        size = np.abs(queries)
        flip = np.where(queries < 0, ~np.uint64(0), np.uint64(0))
        for d, slices in enumerate(self.slices):
            for shift in range(int(size[:, d].max(initial=0)).bit_length()):
                used = np.where((size[:, d] >> shift) & 1 == 1, ~np.uint64(0), np.uint64(0))[:, None]
                if not used.any():
                    continue
                carry = None
                for b, bitmap in enumerate(slices):
                    add = (bitmap ^ flip[:, d, None]) & used
                    while len(total) <= shift + b:
                        total.append(np.zeros(shape, np.uint64))
                    now = total[shift + b]
                    half = now ^ add
                    both = now & add
                    total[shift + b] = half if carry is None else half ^ carry
                    carry = both if carry is None else both | (half & carry)
                place = shift + len(slices)
                while carry is not None and carry.any():
                    if len(total) <= place:
                        total.append(np.zeros(shape, np.uint64))
                    total[place], carry = total[place] ^ carry, total[place] & carry
                    place += 1
        return total

    def top(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place of the query, id, score) of the k best rows of each query."""
        total = self.scores(queries)
        open_ = np.repeat(self.rows[None], len(queries), axis=0)
        first, last = np.searchsorted(self.ids, query_ids, "left"), np.searchsorted(self.ids, query_ids, "right")
        for q in np.flatnonzero(last > first):  # rows with the query's own id
            for row in range(first[q], last[q]):
                open_[q, row >> 6] &= ~(np.uint64(1) << np.uint64(row & 63))
        sure = np.zeros_like(open_)
        count = lambda x: np.bitwise_count(x).sum(axis=1, dtype=np.int64)
        need = np.full(len(queries), k)
        for bitmap in reversed(total):
            high = open_ & bitmap
            n = count(high)
            enough = (n >= need)[:, None]
            sure |= np.where(enough, np.uint64(0), high)
            need = np.where(enough[:, 0], need, need - n)
            open_ = np.where(enough, high, open_ & ~bitmap)
        found = [self._rows(sure)]  # above the boundary; what is left open ties at it
        q, row = self._rows(open_, need)
        found.append((q, row))
        q, row = (np.concatenate(x) for x in zip(*found, strict=True))
        return q, self.ids[row], (self.values[row] * queries[q]).sum(axis=1)

    @staticmethod
    def _rows(bitmaps: np.ndarray, most: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(query, row) of the set bits, the first ``most`` of each query only if given."""
        q, word = np.nonzero(bitmaps)
        if most is not None:
            before = np.cumsum(np.bitwise_count(bitmaps), axis=1, dtype=np.int64)
            needed = before[q, word] - np.bitwise_count(bitmaps[q, word]) < most[q]
            q, word = q[needed], word[needed]
        bits = np.unpackbits(bitmaps[q, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(bool)
        at, bit = np.nonzero(bits)
        q, row = q[at], word[at] * 64 + bit
        if most is not None and len(q):
            start = np.searchsorted(q, q, "left")
            keep = np.arange(len(q)) - start < most[q]
            q, row = q[keep], row[keep]
        return q, row


def _search(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """Index a task's rows block by block and search each block."""
    def blocks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        held, n = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append((batch.column(0).to_numpy(), _matrix(batch.column(1), queries.shape[1])))
                n += batch.num_rows
            if n >= BLOCK_ROWS:
                yield tuple(np.concatenate(x) for x in zip(*held, strict=True))
                held, n = [], 0
        if n:
            yield tuple(np.concatenate(x) for x in zip(*held, strict=True))

    for own, values in blocks():
        index = BitSlicedIndex(own, values)
        step = max(1, CACHE_WORDS // len(index.rows))
        for start in range(0, len(ids), step):
            part = slice(start, start + step)
            q, found, score = index.top(ids[part], queries[part], k)
            yield pa.RecordBatch.from_arrays([pa.array(ids[part][q]), pa.array(found), pa.array(score)], ["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score) of the k rows of ``vectors`` nearest to each row of ``queries``."""
    narrow = lambda df: df.select(F.col(key).cast("long").alias("id"), quantised(F.col(vector), scale).alias("v")).filter("v is not null and id is not null")
    rows, asked = narrow(vectors), narrow(queries).dropDuplicates(["id"])
    blocks = -(-asked.count() // QUERY_BLOCK)
    found = vectors.sparkSession.createDataFrame([], FOUND)
    for b in range(blocks):
        block = asked.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).toArrow().combine_chunks()
        if not block.num_rows:
            continue
        ids, held = block.column("id").to_numpy(), block.column("v").combine_chunks()
        matrix = _matrix(held, int(np.diff(held.offsets.to_numpy()).max()))
        sent = vectors.sparkSession.sparkContext.broadcast((ids, matrix))
        found = found.union(map_arrow(rows, lambda batches, sent=sent: _search(batches, *sent.value, k), FOUND))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
