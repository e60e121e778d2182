"""Remove long byte strings that occur more than once anywhere in a corpus.

Every string of ``length`` bytes that starts at two places or more is removed
at each of them. A sort of all suffixes would find such strings as neighbours,
but its rows would outweigh the corpus many times. So the sort is built block
by block over a sparse cover of the text:

1. The cover holds, for every window of ``length`` bytes, the place of the
   smallest hash of a shorter string in it. Like a difference cover, it holds
   places at equal distances in any two equal windows; here their content picks
   them, so about one byte in fifty is enough. Windows with the same cover place form a run.
2. The cover is ranked: runs are dealt to buckets by the string at their cover place and
   each bucket is sorted by itself. Equal neighbours are repeated runs, which settles
   all their windows at once. Within a task repeated runs are settled first,
   so a passage that many documents share travels once per task.
3. Runs that share only the string at their cover place are ties. Just their windows
   are compared in full, again one bucket at a time.

Strings are compared by 64-bit hashes, and never across documents. Null and
empty texts have nothing to remove, nor have texts shorter than ``length``.
Equal rows are copies of each other. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import find_package, map_arrow, written
from fleetlake.llm.hashing import chunks, mix, powers

#: Length of the strings that choose cover places, as a share of the whole length; bits of a place in a task's chunk.
COVER_SHARE, PLACE_BITS = 0.5, np.uint64(28)
#: A run: hash at its cover place, hash of all its bytes, text, first window, number of windows, settled in its task.
RUN = np.dtype([("cover", "<u8"), ("whole", "<u8"), ("text", "<i8"), ("start", "<u4"), ("count", "<u2"), ("settled", "u1")])
#: A place where windows repeat, or are still to be compared (open 1), or only compared with (open 2).
SPAN = np.dtype([("text", "<i8"), ("start", "<u4"), ("count", "<u4"), ("open", "u1")])
WINDOW = np.dtype([("whole", "<u8"), ("text", "<i8"), ("start", "<u4"), ("open", "u1")])
PACKED, FOUND = "bucket int, rows binary", "id long, spans binary, open boolean"


class Hashes:
    """Hashes of any part of a run of texts."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = powers(len(data))
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1], out=self.total[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.inverse[start])

    def each(self, length: int) -> np.ndarray:
        """Of the string of ``length`` at every place."""
        return mix((self.total[length:] - self.total[:-length]) * self.inverse[:len(self.total) - length])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from minima running forward and backward within blocks."""
    short = -len(values) % width
    blocks = np.pad(values, (0, short), constant_values=np.uint64(2**64 - 1)).reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(backward[:n], forward[width - 1:width - 1 + n])


def cover_runs(data: np.ndarray, starts: np.ndarray, texts: np.ndarray, length: int) -> np.ndarray:
    """The runs of windows with one cover place, for a run of texts."""
    part = max(1, int(length * COVER_SHARE))
    if len(data) < length:
        return np.zeros(0, RUN)
    hashes = Hashes(data)
    cover = hashes.each(part)
    keys = (cover & ~((np.uint64(1) << PLACE_BITS) - np.uint64(1))) | np.arange(len(cover), dtype=np.uint64)
    place = (_smallest(keys, length - part + 1) & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    ends = np.zeros(len(data) + 1, np.int32)  # windows that cross into the next text are left out
    size = np.diff(starts)
    inside = np.repeat(size >= length, size)
    for_text = np.flatnonzero(size >= length)
    np.add.at(ends, starts[for_text + 1] - length + 1, 1)
    np.add.at(ends, starts[for_text + 1], -1)
    window = np.flatnonzero(inside[:len(place)] & (np.cumsum(ends)[:len(place)] == 0))
    if not len(window):
        return np.zeros(0, RUN)
    place = place[window]
    first = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (window[1:] != window[:-1] + 1)]))
    last = np.concatenate([first[1:], [len(window)]]) - 1
    out = np.zeros(len(first), RUN)
    row = np.searchsorted(starts, window[first], "right") - 1
    out["cover"], out["whole"] = cover[place[first]], hashes(window[first], window[last] + length)
    out["text"], out["start"], out["count"] = texts[row], window[first] - starts[row], last - first + 1
    return out


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted keys: the group of each row, and where groups start."""
    new = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
    return np.cumsum(new) - 1, np.flatnonzero(new)


def _distinct(rows: np.ndarray) -> np.ndarray:
    """Sort by content and place; rows that copies of a text sent twice count once."""
    rows = rows[np.lexsort((rows["start"], rows["text"], rows["whole"]))]
    same = (rows["whole"][1:] == rows["whole"][:-1]) & (rows["text"][1:] == rows["text"][:-1]) & (rows["start"][1:] == rows["start"][:-1])
    return rows[np.concatenate([[True], ~same])] if len(rows) else rows


def _spans(rows: np.ndarray, state: int | np.ndarray) -> np.ndarray:
    out = np.zeros(len(rows), SPAN)
    for name in ("text", "start", "count"):
        out[name] = rows[name] if name in rows.dtype.names else 1
    out["open"] = state
    return out


def settle(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of rows with equal content, and one row for each content, marked if it is settled."""
    rows = _distinct(rows)
    group, first = _groups(rows["whole"])
    size = np.bincount(group, minlength=len(first))
    one = rows[first]
    done = one["settled"].astype(bool) | (size > 1)
    repeated = rows[size[group] > 1]
    one["settled"] = done
    return _spans(repeated, 0), one


def _pack(rows: np.ndarray, key: str, buckets: int) -> list[tuple[int, bytes]]:
    """Rows by bucket of a hash; within a bucket by text, which packs well."""
    bucket = ((mix(rows[key].astype(np.uint64)) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    order = np.lexsort((rows["start"], rows["text"], bucket))
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = rows[order]
    return [(k, rows[i:j].tobytes()) for k, (i, j) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if j > i]


def _joined(spans: np.ndarray) -> np.ndarray:
    """Spans of each text in order; settled ones that touch become one."""
    spans = spans[np.lexsort((spans["start"], spans["open"], spans["text"]))]
    if not len(spans):
        return spans
    end = spans["start"].astype(np.int64) + spans["count"]
    new = (spans["text"][1:] != spans["text"][:-1]) | (spans["open"][1:] > 0) | (spans["open"][:-1] > 0) | (spans["start"][1:] > end[:-1])
    first = np.flatnonzero(np.concatenate([[True], new]))
    out = spans[first]
    out["count"] = np.maximum.reduceat(end, first) - out["start"]
    return out


def _by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per text with its spans, and whether any is open; all spans of a text are in one task."""
    spans = _joined(_gathered(batches, SPAN)[0])
    _, first = _groups(spans["text"])
    if len(first):
        cut = [*first.tolist(), len(spans)]
        yield pa.RecordBatch.from_arrays([pa.array(spans["text"][first]), pa.array([spans[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)], pa.binary()),
                                          pa.array(np.maximum.reduceat(spans["open"], first) > 0)], ["id", "spans", "open"])


def _packed_batch(rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], ["bucket", "rows"])


def _cover(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Runs of each chunk by bucket, and in bucket -1 the spans settled within it."""
    for batch in batches:
        for row, data, starts in chunks(batch.column(1)):
            runs = cover_runs(data, starts, batch.column(0)[row:row + len(starts) - 1].to_numpy(), length)
            spans, runs = settle(runs)
            rows = _pack(runs, "cover", buckets) + ([(-1, spans.tobytes())] if len(spans) else [])
            if rows:
                yield _packed_batch(rows)


def _gathered(batches: Iterator[pa.RecordBatch], kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All rows of a task's buckets, and all spans."""
    rows, spans = [np.zeros(0, kind)], [np.zeros(0, SPAN)]
    for batch in batches:
        for bucket, raw in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            (spans if bucket < 0 else rows).append(np.frombuffer(raw, SPAN if bucket < 0 else kind))
    return np.concatenate(rows), np.concatenate(spans)


def _rank(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Sort the runs of a bucket: repeated ones are settled; those that share only their cover place stay open."""
    runs, spans = _gathered(batches, RUN)
    # a row that was settled in one task is repeated for all others with its content
    runs = _distinct(runs)
    group, first = _groups(runs["whole"])
    repeated = (np.bincount(group, minlength=len(first)) > 1) | (np.maximum.reduceat(runs["settled"], first) > 0 if len(first) else False)
    settled = _spans(runs[repeated[group]], 0)
    one = runs[first]
    order = np.argsort(one["cover"], kind="stable")
    one, done = one[order], repeated[order]
    group, first = _groups(one["cover"])
    tied = np.bincount(group, minlength=len(first)) > 1
    waiting = np.bincount(group, weights=~done, minlength=len(first)) > 0
    keep = (tied & waiting)[group]
    spans = _joined(np.concatenate([spans, settled, _spans(one[keep], np.where(done[keep], 2, 1))]))
    if len(spans):
        yield _packed_batch(_pack(spans, "text", buckets))


def _windows(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Every window of the open spans of a text, by bucket of its hash."""
    for batch in batches:
        for row, data, starts in chunks(batch.column(1)):
            part = [np.frombuffer(b, SPAN) for b in batch.column(2)[row:row + len(starts) - 1].to_pylist()]
            spans = np.concatenate(part)
            begin = starts[np.repeat(np.arange(len(part)), [len(p) for p in part])] + spans["start"]
            is_open = spans["open"] > 0
            spans, begin = spans[is_open], begin[is_open]
            count = spans["count"].astype(np.int64)
            of = np.repeat(np.arange(len(spans)), count)
            step = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
            out = np.zeros(len(of), WINDOW)
            out["whole"] = Hashes(data)(begin[of] + step, begin[of] + step + length)
            out["text"], out["start"], out["open"] = spans["text"][of], spans["start"][of] + step, spans["open"][of]
            out = _distinct(out)
            if len(out):
                yield _packed_batch(_pack(out, "whole", buckets))


def _compare(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Open windows that equal another one, by bucket of their text."""
    windows = _distinct(_gathered(batches, WINDOW)[0])
    group, first = _groups(windows["whole"])
    repeated = np.bincount(group, minlength=len(first))[group] > 1
    spans = _joined(_spans(windows[repeated & (windows["open"] == 1)], 0))
    if len(spans):
        yield _packed_batch(_pack(spans, "text", buckets))


def _cut(length: int) -> Callable[[pa.Array, pa.Array], pa.Array]:
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        """n_removed, n_spans and digest of what is kept, for texts with spans."""
        out = []
        for text, raw in zip(texts, spans, strict=True):
            if not raw.is_valid:
                out.append(None)
                continue
            data, found = text.as_py().encode(), np.frombuffer(raw.as_py(), SPAN)
            found = found[found["open"] == 0]
            cover = np.zeros(len(data) + 1, np.int64)
            np.add.at(cover, found["start"], 1)
            np.add.at(cover, found["start"].astype(np.int64) + found["count"] + length - 1, -1)
            gone = np.cumsum(cover)[:-1] > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            out.append({"n_removed": int(gone.sum()), "n_spans": int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(data) else 0,
                        "kept_sha256": hashlib.sha256(kept).hexdigest(), "kept": kept.decode(errors="replace")})
        return pa.array(out, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.string())]))

    return cut


def without_repeats(docs: DataFrame, length: int = 200, text: str = "text") -> DataFrame:
    """Add ``repeats`` to every document: n_bytes, n_removed, n_spans, kept_sha256 and kept.

    ``kept`` is the text that is left; where a cut falls into a character, it holds a replacement mark.
    """
    spark = docs.sparkSession
    find_package(spark)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    whole, sizes = F.coalesce(F.col(text), F.lit("")), F.octet_length(F.coalesce(F.col(text), F.lit("")))
    name = F.conv(F.substring(F.md5(whole), 1, 15), 16, 10).cast("long").alias("id")
    texts = docs.filter(sizes >= length).select(name, whole.alias("whole"))
    copied = texts.groupBy("id").count().filter("count > 1").select("id", F.lit(True).alias("copied"))

    deal = lambda packed: packed.repartition(buckets, F.when(F.col("bucket") < 0, F.rand(7)).otherwise(F.col("bucket")))
    by_text = lambda packed: map_arrow(deal(packed), _by_text, FOUND)
    cover = map_arrow(texts, lambda b: _cover(b, length, buckets), PACKED)
    ranked = written(map_arrow(deal(cover), lambda b: _rank(b, buckets), PACKED), "ranked")
    tied = texts.join(by_text(ranked).filter("open"), "id").select("id", "whole", "spans")
    compared = map_arrow(deal(map_arrow(tied, lambda b: _windows(b, length, buckets), PACKED)), lambda b: _compare(b, buckets), PACKED)
    # written, so that the join below can split the many rows of a text that is copied very often
    found = written(by_text(ranked.union(compared)).drop("open").join(copied, "id", "full"), "repeats")

    joined = docs.select(F.struct("*").alias("row"), name).join(found, "id", "left").withColumn("whole", F.coalesce(F.col(f"row.`{text}`"), F.lit("")))
    some = F.col("spans").isNotNull() & F.col("copied").isNull()
    cut = F.arrow_udf(_cut(length), "n_removed long, n_spans long, kept_sha256 string, kept string")(
        F.when(some, F.col("whole")), F.when(some, F.col("spans")))
    size = F.octet_length("whole").cast("long")
    result = lambda removed, spans, kept: F.struct(size.alias("n_bytes"), removed.alias("n_removed"), spans.alias("n_spans"),
                                                   F.sha2(kept, 256).alias("kept_sha256"), kept.alias("kept"))
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    out = joined.withColumn("cut", cut)
    by_cut = F.struct(size.alias("n_bytes"), F.col("cut.n_removed"), F.col("cut.n_spans"), F.col("cut.kept_sha256"), F.col("cut.kept"))
    return out.select("row.*", F.when(F.col("copied"), result(size, one, F.lit(""))).when(F.col("cut").isNotNull(), by_cut)
                      .otherwise(result(none, none, F.col("whole"))).alias("repeats"))
