"""Exact similarity join of documents by their sets of word shingles.

Each set is indexed as a point: its shingles are hashed into groups, and the
point holds the count of each group. The sum of the smaller counts of two
points is at least the overlap of their sets, so pairs whose sum is too small
need no comparison.

1. Documents with equal sets become one node, so exact copies cost nothing more.
2. The groups are dealt to as many blocks that any two sets similar enough must
   have equal counts in several whole blocks. Nodes meet where a block's counts
   are equal: the leaves at the top of the tree. Each set leaves out as many
   leaves as can be spared: first the frequent ones, so that documents that only
   share a common passage do not meet, then those with the fewest shingles, which
   unrelated documents have in common by chance. How often each leaf occurs is
   summed over all documents in a table of fixed size. Of the nodes in a leaf only links to its
   smallest are kept, first per task, then overall; their components are
   families, and similar sets are always in one family.
3. Families, ordered by set size, are cut into pages of a bounded number of
   nodes. For pages that share a family, the tree goes on in a task: boxes around
   a few points each are compared by the sum of the smaller maxima, then single
   points. Only points move for this. The texts of nodes with a surviving pair
   follow, and those pairs are verified on the sets themselves.
4. Components of the verified links are the result.

Null texts and texts without words have an empty set, linked with nothing. A
text with fewer words than a shingle has all of them as one. Rows with equal
keys are told apart by their text. An empty table gives an empty result.
Shingles are compared by 52-bit hashes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import find_package, map_arrow, numbered, written
from fleetlake.llm.components import components
from fleetlake.llm.hashing import chunks, mix, shingle_sets

#: Groups of a block and of a point; nodes of a page and of a box.
BLOCK_GROUPS, POINT_GROUPS, PAGE, BOX = 1 << 20, 512, 256, 8
#: Blocks to spare for each one in which similar sets may differ.
SPARE = 1
#: Cells in which the keys of blocks are counted, and slots in which the cells are summed up.
CELLS, SLOTS = 1 << 22, 1 << 8
#: Bytes of text hashed together.
CHUNK_BYTES = 1 << 19


def _bounds(largest: int, percent: int) -> np.ndarray:
    """Upper ends of size classes; sets similar enough are in one class or in neighbouring ones."""
    ends = [0, 1]
    while ends[-1] < largest:
        ends.append(-(-ends[-1] * 100 // percent))
        ends[-1] += ends[-1] == ends[-2]
    return np.array([*ends, -(-ends[-1] * 100 // percent) + 1])


def block_keys(sets: np.ndarray, sizes: np.ndarray, percent: int, seen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which each set meets similar ones, and the set that each belongs to.

    Sets of sizes a and b that are similar enough differ in at most ``most = (a + b) * (100 - percent) / (100 + percent)``
    shingles. Of ``most + 1 + spare`` blocks they have at least ``spare + 1`` equal ones. With ``seen``, how often each
    cell of keys occurs, a set keeps only its ``most + 1`` best keys, the rarest first and of equally rare ones those of
    the most shingles: the best key of the equal blocks is among them for both sets, as all sets rank keys alike.
    """
    n = len(sizes)
    ends = _bounds(int(sizes.max(initial=1)), percent)
    own = np.searchsorted(ends, sizes)
    text = np.repeat(np.arange(n), sizes)
    high = sets >> np.uint64(20)
    keys, owner = [], []
    for step in (0, 1):
        size_class = own + step
        most = 2 * ends[size_class] * (100 - percent) // (100 + percent)
        blocks = np.where((most > 0) & (sizes > 0), most + 1 + SPARE * most, 0)
        begin = np.cumsum(blocks) - blocks
        used = blocks[text] > 0
        at = begin[text[used]] + ((high[used] * blocks[text[used]].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        total = np.zeros(blocks.sum(), np.uint64)
        if len(at):
            first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
            total[at[first]] = np.add.reduceat(mix((sets[used] & np.uint64(BLOCK_GROUPS - 1)) + np.uint64(1)), first)
        of = np.repeat(np.arange(n), blocks)
        place = (np.arange(len(of)) - begin[of]).astype(np.uint64)
        salt = size_class[of].astype(np.uint64) * np.uint64(0xA0761D6478BD642F) + place * np.uint64(0xE7037ED1A0B428DB)
        key = mix(total + mix(salt))
        if seen is not None:
            held = np.bincount(at, minlength=len(of))
            # equal keys stand at the same place, so ties fall alike in all sets
            rank = (seen[_cell(key)].astype(np.uint64) << np.uint64(32)) | (np.uint64(0xFFFFFFFF) - held.astype(np.uint64))
            order = np.lexsort((rank, of))
            order = order[np.arange(len(of)) - begin[of] <= most[of]]
            key, of = key[order], of[order]
        keys.append(key)
        owner.append(of)
    return np.concatenate(keys), np.concatenate(owner)


def _cell(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64(CELLS - 1)).astype(np.int64)


def _sets(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """For each run of texts: its rows, the sets, their sizes and 128-bit digests."""
    for batch in batches:
        for row, data, starts in chunks(batch.column("text"), CHUNK_BYTES):
            sets, sizes = shingle_sets(data, starts, shingle)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            digest = [np.diff(np.concatenate([[np.uint64(0)], np.cumsum(mix(sets + np.uint64(k)), dtype=np.uint64)])[ends]).view(np.int64) for k in (1, 2)]
            yield batch.slice(row, len(sizes)), sets, sizes, digest


def pack_points(sets: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """The count of each group of each set, in half a byte each if all fit, else in one or four."""
    text = np.repeat(np.arange(len(sizes)), sizes)
    group = (sets >> np.uint64(8)).astype(np.int64) & (POINT_GROUPS - 1)
    counts = np.bincount(text * POINT_GROUPS + group, minlength=len(sizes) * POINT_GROUPS).reshape(-1, POINT_GROUPS)
    halves = (counts[:, ::2] | counts[:, 1::2] << 4).astype(np.uint8)
    most = counts.max(axis=1, initial=0).tolist()
    return [halves[i].tobytes() if m < 16 else counts[i].astype(np.uint8 if m < 256 else np.uint32).tobytes() for i, m in enumerate(most)]


def unpack_points(packed: list[bytes]) -> np.ndarray:
    """The counts that ``pack_points`` stored, a row for each set."""
    points = np.zeros((len(packed), POINT_GROUPS), np.int32)
    for row, data in zip(points, packed, strict=True):
        if len(data) == POINT_GROUPS // 2:
            halves = np.frombuffer(data, np.uint8)
            row[::2], row[1::2] = halves & 15, halves >> 4
        else:
            row[:] = np.frombuffer(data, np.uint8 if len(data) == POINT_GROUPS else np.uint32)
    return points


DOCUMENT, SEEN = "key long, hash long, n int, set_a long, set_b long, point binary", "slot int, counts binary"


def _slots(seen: np.ndarray) -> dict[str, pa.Array]:
    return {"slot": pa.array(range(SLOTS), pa.int32()), "counts": pa.array([zlib.compress(x.tobytes(), 1) for x in np.split(seen, SLOTS)], pa.binary())}


def _prepare(batches: Iterator[pa.RecordBatch], shingle: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Set size, digest and point of each document; then, in rows of their own, how often each cell of keys occurs in the task's documents."""
    types = {"key": pa.int64(), "hash": pa.int64(), "n": pa.int32(), "set_a": pa.int64(), "set_b": pa.int64(), "point": pa.binary(), "slot": pa.int32(), "counts": pa.binary()}

    def filled(columns: dict[str, pa.Array]) -> pa.RecordBatch:
        rows = len(next(iter(columns.values())))
        return pa.RecordBatch.from_pydict({c: columns.get(c, pa.nulls(rows, t)) for c, t in types.items()})

    seen = np.zeros(CELLS, np.uint32)
    for rows, sets, sizes, digest in _sets(batches, shingle):
        cells, counts = np.unique(_cell(block_keys(sets, sizes, percent)[0]), return_counts=True)
        seen[cells] += counts.astype(np.uint32)
        yield filled({"key": rows.column("key"), "hash": rows.column("hash"), "n": pa.array(sizes, pa.int32()), "set_a": pa.array(digest[0]),
                      "set_b": pa.array(digest[1]), "point": pa.array(pack_points(sets, sizes), pa.binary())})
    if seen.any():
        yield filled(_slots(seen))


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counts of each slot, one row at a time; sums stop at the largest 32-bit number."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for slot, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            total[slot] = total.get(slot, 0) + np.frombuffer(zlib.decompress(counts), np.uint32).astype(np.uint64)
    rows = [zlib.compress(np.minimum(x, np.uint64(0xFFFFFFFF)).astype(np.uint32).tobytes(), 1) for x in total.values()]
    yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array(rows, pa.binary())], ["slot", "counts"])


def key_counts(parts: DataFrame) -> np.ndarray:
    """How often each cell of keys occurs in all texts, from each task's counts; the result has ``CELLS`` numbers, whatever the input.

    In a large corpus many rare keys share a cell, so counts up to twice the usual one say nothing and are made equal.
    """
    seen = np.zeros((SLOTS, CELLS // SLOTS), np.uint32)
    for row in map_arrow(parts.repartition("slot"), _add_counts, SEEN).collect():
        seen[row["slot"]] = np.frombuffer(zlib.decompress(row["counts"]), np.uint32)
    return np.maximum(seen.ravel(), np.uint32(min(2 * int(np.median(seen)) + 8, 0xFFFFFFFF)))


MET = "bucket int, keys binary, nodes binary"


def _stars(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of equal keys: the key, its smallest node, and the links of other nodes to it."""
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    first = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
    least = nodes[first][np.cumsum(first) - 1] if len(keys) else nodes
    links = np.unique(np.stack([nodes, least], axis=1)[nodes != least], axis=0)
    return keys[first], nodes[first], links[:, 0], links[:, 1]


def _deal(batches: Iterator[pa.RecordBatch], buckets: int, shingle: int, percent: int, seen: Broadcast[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Pack (key, set) pairs by bucket of the key, after linking the sets that meet among these texts (bucket -1)."""
    for _, sets, sizes, digest in _sets(batches, shingle):
        keys, owner = block_keys(sets, sizes, percent, seen.value)
        keys, nodes, a, b = _stars(keys, digest[0][owner])
        ends = np.searchsorted((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1))
        rows = [(-1, a.tobytes(), b.tobytes())] if len(a) else []
        rows += [(k, keys[i:j].tobytes(), nodes[i:j].tobytes()) for k, (i, j) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if j > i]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.binary(), pa.binary()), strict=True)],
                                             ["bucket", "keys", "nodes"])


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the nodes of equal keys; rows of bucket -1 are links already."""
    keys, nodes, links = [], [], []
    for batch in batches:
        for bucket, k, v in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if bucket < 0:
                links.append((np.frombuffer(k, np.int64), np.frombuffer(v, np.int64)))
            else:
                keys.append(np.frombuffer(k, np.uint64))
                nodes.append(np.frombuffer(v, np.int64))
    if keys:
        links.append(_stars(np.concatenate(keys), np.concatenate(nodes))[2:])
    if links:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*links, strict=True)], ["a", "b"])


class _Joined:
    """Which nodes are linked already, directly or not."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def root(self, x: int) -> int:
        while self.up[x] != x:
            self.up[x] = x = self.up[self.up[x]]
        return x


def close_points(points: np.ndarray, sizes: np.ndarray, family: np.ndarray, page: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs a < b of one family whose points allow enough overlap, between different pages if there are two, else within the page."""
    boxes = [np.arange(i, min(i + BOX, j)) for a, b in _runs(page) for i in range(a, b, BOX) for j in [b]]
    top = np.stack([points[b].max(axis=0) for b in boxes])
    least = np.array([sizes[b].min() for b in boxes])
    two = page[0] != page[-1]
    lowest, highest = np.array([family[b].min() for b in boxes]), np.array([family[b].max() for b in boxes])
    for i, box in enumerate(boxes):
        # overlap * (100 + percent) >= percent * (a + b)
        overlap = np.minimum(top[i], top[i:]).sum(axis=1)
        near = (overlap * (100 + percent) >= percent * (least[i] + least[i:])) & (lowest[i] <= highest[i:]) & (lowest[i:] <= highest[i])
        for k in np.flatnonzero(near) + i:
            if two and page[box[0]] == page[boxes[k][0]]:
                continue
            bound = np.minimum(points[box][:, None], points[boxes[k]][None]).sum(axis=2)
            close = (bound * (100 + percent) >= percent * (sizes[box][:, None] + sizes[boxes[k]])) & (family[box][:, None] == family[boxes[k]])
            x, y = np.nonzero(close & (box[:, None] < boxes[k]))
            yield box[x], boxes[k][y]


def similar_pairs(sets: list[np.ndarray], points: np.ndarray, family: np.ndarray, page: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all sets similar enough; pairs that are joined already are passed over."""
    sizes, joined, links = np.array([len(s) for s in sets]), _Joined(len(sets)), []
    for close in close_points(points, sizes, family, page, percent):
        for a, b in zip(*(x.tolist() for x in close), strict=True):
            if (ra := joined.root(a)) != (rb := joined.root(b)):
                at = np.searchsorted(sets[b], sets[a])
                common = int((sets[b][np.minimum(at, sizes[b] - 1)] == sets[a]).sum())
                if common * 100 >= percent * (sizes[a] + sizes[b] - common):
                    joined.up[ra] = rb
                    links.append((a, b))
    return links


def _runs(page: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of equal pages."""
    cut = np.flatnonzero(np.concatenate([[True], page[1:] != page[:-1], [True]]))
    return list(zip(cut[:-1].tolist(), cut[1:].tolist(), strict=True))


def similar_documents(docs: DataFrame, shingle: int, percent: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, hash, n_shingles, component, group): each document's set size and the smallest key it is linked with.

    Documents link when their sets' intersection is at least ``percent`` per cent of their union. ``hash`` is
    xxhash64 of the text, to tell rows with equal keys apart; a null key comes before all others. ``group`` numbers
    the components, null for empty sets: unlike keys, it never joins documents that aren't linked. How many links a
    document has isn't counted, as pairs that are joined already need no comparison.
    """
    spark = docs.sparkSession
    find_package(spark)
    texts = docs.select(F.col(key).cast("long").alias("key"), F.xxhash64(text).alias("hash"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    stored = written(map_arrow(texts, lambda b: _prepare(b, shingle, percent), f"{DOCUMENT}, {SEEN}"), "sets")
    prepared = stored.filter("slot IS NULL").drop("slot", "counts")
    equal = ["n", "set_a", "set_b"]
    nodes = prepared.filter("n > 0").groupBy(*equal).agg(F.min(F.struct("key", "hash")).alias("doc"), F.any_value("point").alias("point"))
    nodes = written(nodes.select("*", F.monotonically_increasing_id().alias("node")), "nodes")

    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    seen = spark.sparkContext.broadcast(key_counts(stored.filter("slot IS NOT NULL").select("slot", "counts")))
    met = map_arrow(texts, lambda b: _deal(b, buckets, shingle, percent, seen), MET)
    near = map_arrow(met.repartition(buckets, F.when(F.col("bucket") < 0, F.rand(7)).otherwise(F.col("bucket"))), _meet, "a long, b long")
    families = written(components(near), "families")

    members = nodes.drop("point").join(families.withColumnRenamed("node", "set_a"), "set_a").select("node", "n", "doc", F.col("component").alias("family"))
    members = numbered(members, [F.col("family"), F.col("n"), F.col("node")], "place").withColumn("page", F.floor(F.col("place") / PAGE))
    members = written(members.drop("place"), "members")
    # a page meets itself and those where one of its families goes on with sets small enough
    spans = members.groupBy("family", "page").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    later = spans.toDF("family", "page_b", "low_b", "high_b")
    across = spans.join(later, "family").filter((F.col("page") < F.col("page_b")) & (F.col("low_b") * percent <= F.col("high") * 100))
    pairs = across.select("page", "page_b").distinct().union(spans.select("page", F.col("page").alias("page_b")).distinct())
    pairs = pairs.select("page", F.struct("page", "page_b").alias("pair")).union(
        pairs.filter("page < page_b").select(F.col("page_b").alias("page"), F.struct("page", "page_b").alias("pair")))
    in_order = [("page", "ascending"), ("family", "ascending"), ("n", "ascending")]

    def columns(group: pa.Table) -> tuple[np.ndarray, ...]:
        return tuple(group.column(c).to_numpy() for c in ("node", "n", "family", "page"))

    def prune(group: pa.Table) -> pa.Table:
        group = group.sort_by(in_order)
        node, n, family, page = columns(group)
        left = np.zeros(len(node), bool)
        for close in close_points(unpack_points(group.column("point").to_pylist()), n, family, page, percent):
            for side in close:
                left[side] = True
        pair = group.column("pair").slice(0, 1).to_pylist()[0]
        return pa.table({"node": node[left], **{c: np.full(left.sum(), v, np.int64) for c, v in pair.items()}})

    # Members grow with the corpus, so they are never broadcast.
    points = members.select("node", "family", "page", "n").hint("merge").join(nodes.select("node", "point"), "node")
    left = written(points.join(pairs, "page").groupBy("pair").applyInArrow(prune, "node long, page long, page_b long"), "candidates")
    # Two hashes name a row: no second shuffle is needed to drop repeated rows.
    row = F.xxhash64("key", "hash").alias("row")
    wanted = members.join(left.select("node").distinct(), "node").select("node", "family", "page", "n", "doc.*").select("node", "family", "page", "n", row, "hash")
    held = wanted.hint("merge").join(texts.select(row, "hash", "text"), ["row", "hash"]).dropDuplicates(["row", "hash"]).drop("row", "hash")

    def verify(group: pa.Table) -> pa.Table:
        group = group.sort_by(in_order).combine_chunks()
        sets, packed = [], []
        for _, data, starts in chunks(group.column("text").combine_chunks(), CHUNK_BYTES):
            found, sizes = shingle_sets(data, starts, shingle)
            sets += np.split(found, np.cumsum(sizes)[:-1])
            packed += pack_points(found, sizes)
        node, _, family, page = columns(group)
        links = similar_pairs(sets, unpack_points(packed), family, page, percent)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": node[a], "b": node[b]})

    pair = F.struct(F.col("page").alias("page_a"), "page_b").alias("pair")
    links = held.join(left.select("node", pair), "node").groupBy("pair").applyInArrow(verify, "a long, b long")
    linked = components(links)
    low = linked.join(nodes.select("node", "doc.key"), "node").groupBy("component").agg(F.min("key").alias("low"))
    named = nodes.join(linked.join(low, "component"), "node", "left").select(
        *equal, F.coalesce("low", "doc.key").alias("component"), F.coalesce("component", "node").alias("group"))
    out = prepared.select("key", "hash", *equal).join(written(named, "named"), equal, "left")
    return out.select("key", "hash", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "key").alias("component"), "group")
