"""Pack tokenised documents into sequences of a fixed length with little left empty.

Documents are tokenised, closed with an end id and cut only where they are
longer than a sequence. Pieces then go to groups of a bounded size, chosen by
their place in the stored table, so neither a hot source nor equal documents
make a large group. Within a group:

- pieces above a third of the capacity can stand at most twice in a sequence:
  each, longest first, is matched with the longest other one that still fits;
- smaller pieces, longest first, go to the sequence they fill best.

A group leaves about one sequence partly empty, out of tens of thousands.

Null and empty texts are a single end id. Rows with equal keys are packed
apart. An empty table gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import find_package, map_arrow, written

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Pieces packed together by one task.
GROUP_ROWS = 100_000
#: Words a worker keeps the ids of, in each of two generations.
KEPT_WORDS = 400_000


class WordIds:
    """Token ids of texts, by a tokenizer that drops white space and treats each word alone.

    Words repeat, so their ids are kept: in a young generation of bounded size and in the one before it.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.young: dict[str, bytes] = {"": b""}
        self.old: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        """Put the ids of new words into the young generation."""
        if len(self.young) > KEPT_WORDS:
            self.old, self.young = self.young, {"": b""}
        ends, new = {}, set()
        for w in words:
            if (known := self.old.get(w)) is not None:
                self.young[w] = known
                continue
            # a mark after Latin letters is a token of its own, and case doesn't count
            stem, end = (w[:-1], w[-1]) if w[-1] in ".," and len(w) > 1 else (w, "")
            if stem.isalpha() and max(stem) < "Ā":
                stem = stem.lower()
            else:
                stem, end = w, ""
            ends[w] = stem, end
            new.update(x for x in (stem, end) if x not in self.young)
        for w in [w for w in new if w in self.old]:
            self.young[w] = self.old[w]
            new.remove(w)
        order = list(new)
        for w, found in zip(order, self.tokenizer.encode_batch(order, add_special_tokens=False), strict=True):
            self.young[w] = np.array(found.ids, "<u4").tobytes()
        for w, (stem, end) in ends.items():
            self.young[w] = self.young[stem] + self.young[end]

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids."""
        words = text.replace("\n", " ").split(" ")
        while True:
            try:
                return b"".join(map(self.young.__getitem__, words))
            except KeyError:  # a new word, or the generations have just changed
                self._learn({w for w in words if w not in self.young})


_ENCODERS: dict[str, WordIds] = {}


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    """Cut each document's ids into pieces; a worker process keeps its tokenizer between tasks."""
    encoder = _ENCODERS.get(tokenizer) or _ENCODERS.setdefault(tokenizer, WordIds(tokenizer))
    end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity
    for batch in batches:
        out = []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids = encoder.encode(text.as_py() or "") + end
            out += [(doc, n, at // 4, min(step, len(ids) - at) // 4, zlib.crc32(ids[at:at + step])) for n, at in enumerate(range(0, len(ids), step))]
        if out:
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's pieces of at most ``capacity`` ids: doc_id, piece, start, length and CRC-32 of the ids."""
    return map_arrow(docs.select(F.col(key).cast("long"), text), lambda b: _pieces(b, tokenizer, capacity, end_id), PIECES)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    large = order[3 * lengths[order] > capacity]
    waiting: dict[int, list[int]] = {}
    for item in large[::-1].tolist():
        waiting.setdefault(int(lengths[item]), []).append(item)
    sizes = sum(1 << n for n in waiting)  # bit n: a large piece of n ids still waits
    room: dict[int, list[int]] = {}
    gaps = count = 0  # bit n: a sequence has room for n ids

    def take(n: int) -> int:
        nonlocal sizes
        item = waiting[n].pop()
        if not waiting[n]:
            sizes ^= 1 << n
        return item

    def leave(seq: int, n: int) -> None:
        nonlocal gaps
        room.setdefault(n, []).append(seq)
        gaps |= 1 << n

    while sizes:
        size = sizes.bit_length() - 1
        sequence[take(size)], left = count, capacity - size
        if partner := (sizes & ((2 << left) - 1)).bit_length() - 1 if sizes & ((2 << left) - 1) else 0:
            item = take(partner)
            sequence[item], offset[item], left = count, size, left - partner
        leave(count, left)
        count += 1
    for item in order[len(large):].tolist():
        size = int(lengths[item])
        if fits := gaps >> size:
            left = size + (fits & -fits).bit_length() - 1
            seq = room[left].pop()
            if not room[left]:
                gaps ^= 1 << left
        else:
            seq, left, count = count, capacity, count + 1
        sequence[item], offset[item] = seq, capacity - left
        leave(seq, left - size)
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to a table of pieces with a ``length`` of 1 to ``capacity``."""
    stored = written(pieces, "pieces")
    groups = max(1, round(stored.count() / GROUP_ROWS))

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = place(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=group["_group"] * 2**32 + sequence, offset=offset).drop(columns="_group")

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema] + ["sequence_id long", "offset long"])
    dealt = stored.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    find_package(pieces.sparkSession)
    return dealt.groupBy("_group").applyInPandas(packed, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise, cut and pack whole documents; one row per piece."""
    return pack(token_pieces(docs, tokenizer, capacity, end_id, key, text), capacity)
