"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cover the same bytes. Where tokens of both end at one byte,
they are cut into groups: often one token each, else a few against a few. Two
tokens are linked if their bytes overlap. How many documents hold a link says
which id of one vocabulary stands for an id of the other.

Groups are found along diagonals: while each token ends where its partner does,
the two lists of ends are equal at a constant shift of their places. Growing
stretches of the lists are compared whole until they differ, so one-to-one
stretches are jumped over; the group behind them is walked token by token and
gives the new shift.

A space between two words starts a token in both vocabularies, so ids are kept
per word, and a very long text is aligned in segments. Texts that are null,
empty, or that a tokenizer doesn't give back as they were, have no tokens. Rows
with equal keys are aligned apart. An empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import map_arrow, written

#: A single space between words; more than one may share tokens.
CUT = re.compile(r"(?<=[^ ]) (?=\S)")
#: Words a worker keeps the ids of, in each of two generations; words of a segment; tokens aligned together.
KEPT_WORDS, SEGMENT_WORDS, CHUNK_TOKENS = 200_000, 100_000, 500_000
#: Most id pairs that are sent to all executors (about 100 MB); more are joined by shuffling.
BROADCAST_PAIRS = 4_000_000


class TwoVocabularies:
    """Ids of words in a byte-level vocabulary (A) and in one of pieces with a leading space (B)."""

    def __init__(self, path_a: str, path_b: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        names = self.a.get_vocab()
        self.size_a, self.size_b = max(names.values()) + 1, self.b.get_piece_size()
        # a byte-level entry has one character for each byte
        self.length_a = np.zeros(self.size_a, np.int64)
        self.length_a[list(names.values())] = [len(name) for name in names]
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.size_b)))]
        self.length_b = np.array([len(x) for x in self.bytes_b])
        # each id as text, followed by what stands behind it within a side and at its end
        self.spelled = np.array([f"{i}{end}" for size, ends in ((self.size_a, ",|"), (self.size_b, ",;")) for i in range(size) for end in ends], object)
        self.young: tuple[dict[str, bytes], dict[str, bytes]] = ({}, {})
        self.old: tuple[dict[str, bytes], dict[str, bytes]] = ({}, {})
        self.changed: set[str] = set()

    def _cut(self, text: str, ends: np.ndarray) -> tuple[list[bytes], list[bytes]] | None:
        """Ids of the text between the byte places ``ends``; None if a vocabulary changes the text or has a token across them."""
        sides, data = [], b" " + text.encode()
        in_a, in_b = self.a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids, self.b.encode(text)
        if b"".join(map(self.bytes_b.__getitem__, in_b)) != data:
            return None
        for ids, length in ((np.array(in_a, np.int32), self.length_a), (np.array(in_b, np.int32), self.length_b)):
            reached = np.concatenate([[0], np.cumsum(length[ids])])
            at = np.searchsorted(reached, ends)
            if reached[-1] != len(data) or (reached[at] != ends).any():
                return None
            raw, at = ids.tobytes(), (4 * at).tolist()
            sides.append([raw[x:y] for x, y in zip([0, *at], at, strict=False)])
        return sides[0], sides[1]

    def _learn(self, words: list[str]) -> None:
        """Keep the ids of new words, and note words whose bytes change."""
        if len(self.young[0]) > KEPT_WORDS:
            self.old, self.young = self.young, ({}, {})
        alone, joined = [], []
        for w in {w for w in words if w not in self.young[0]}:
            if w in self.old[0]:
                for old, young in zip(self.old, self.young, strict=True):
                    young[w] = old[w]
            else:
                (joined if w and w == w.strip() else alone).append(w)
        # words with white space at an end would share tokens with their neighbours
        found = self._cut(" ".join(joined), np.cumsum([len(w.encode()) + 1 for w in joined])) if joined else ([], [])
        if found is None:
            found, alone, joined = ([], []), alone + joined, []
        for young, ids in zip(self.young, found, strict=True):
            young.update(zip(joined, ids, strict=True))
        for w in alone:
            one = self._cut(w, np.array([len(w.encode()) + 1]))
            self.young[0][w], self.young[1][w] = (side[0] for side in one or ([b""], [b""]))
            if one is None:
                self.changed.add(w)

    def encode(self, words: list[str]) -> tuple[bytes, bytes] | None:
        """32-bit ids of the words in both vocabularies; None if a vocabulary changes one of them."""
        while True:
            try:
                a, b = (b"".join(map(ids.__getitem__, words)) for ids in self.young)
                return None if self.changed and not self.changed.isdisjoint(words) else (a, b)
            except KeyError:
                self._learn(words)


def aligned(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The last token of each group in A and in B, then the A and B tokens of all links.

    Both lists of ends grow and stop at the same byte.
    """
    a, b, most, width = ends_a.tolist(), ends_b.tolist(), len(ends_a), 8
    # different marks behind the last ends stop every comparison there
    raw_a, raw_b = (np.append(ends, mark).astype(np.int64).tobytes() for ends, mark in ((ends_a, -1), (ends_b, -2)))
    at_a, at_b, lengths, link_a, link_b = [], [], [], [], []
    i = j = 0
    while i < most:
        while a[i] != b[j]:  # walk through an irregular group; its last tokens end together
            link_a.append(i)
            link_b.append(j)
            if a[i] < b[j]:
                i += 1
            else:
                j += 1
        begin, at, shift, step = i, (i + 1) * width, (j - i) * width, width
        while raw_a[at:at + step] == raw_b[at + shift:at + shift + step]:
            at, step = at + step, 2 * step
        while step > width:
            step //= 2
            if raw_a[at:at + step] == raw_b[at + shift:at + shift + step]:
                at += step
        at_a.append(begin)
        at_b.append(j)
        i = at // width
        j = i + shift // width
        lengths.append(i - begin)
    lengths = np.array(lengths, np.int64)
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    last_a, last_b = (np.repeat(np.array(at, np.int64), lengths) + within for at in (at_a, at_b))
    return last_a, last_b, np.concatenate([last_a, np.array(link_a, np.int64)]), np.concatenate([last_b, np.array(link_b, np.int64)])


@dataclass
class Segment:
    """What a stretch of a document holds: tokens and groups, their text, and how often each id pair is linked."""

    n_a: int
    n_b: int
    n_groups: int
    n_links: int
    groups: str
    pairs: np.ndarray
    times: np.ndarray


def align_segments(texts: list[tuple[bytes, bytes]], known: TwoVocabularies) -> list[Segment]:
    """Align stretches of text, given as ids, all at once."""
    ids_a, ids_b = (np.frombuffer(b"".join(x), np.int32) for x in zip(*texts, strict=True))
    end_a, end_b = (np.cumsum([len(t[k]) // 4 for t in texts]) for k in (0, 1))
    last_a, last_b, link_a, link_b = aligned(np.cumsum(known.length_a[ids_a]), np.cumsum(known.length_b[ids_b]))
    # in text order, the tokens of a group in A come before those in B
    in_a, in_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    code_a, code_b = ids_a * np.int64(2), (known.size_a + ids_b) * np.int64(2)
    code_a[last_a] += 1
    code_b[last_b] += 1
    codes = np.zeros(len(ids_a) + len(ids_b), np.int64)
    codes[np.arange(len(ids_a)) + np.repeat(last_b + 1 - in_b, in_a)] = code_a
    codes[np.arange(len(ids_b)) + np.repeat(last_a + 1, in_b)] = code_b
    spelled, ends = known.spelled[codes].tolist(), (end_a + end_b).tolist()
    # links of a segment, as segment number and id pair
    pair = ids_a[link_a] * np.int64(known.size_b) + ids_b[link_b]
    span = np.int64(known.size_a) * known.size_b
    keys, times = np.unique(np.searchsorted(end_a, link_a, "right") * span + pair, return_counts=True)
    cut = np.searchsorted(keys, np.arange(1, len(texts)) * span)
    pairs = (keys % span // known.size_b << 32) + keys % known.size_b
    pairs, times = np.split(pairs, cut), np.split(times.astype(np.int32), cut)
    groups = np.diff(np.searchsorted(last_a, end_a), prepend=0).tolist()
    return [Segment(len(t[0]) // 4, len(t[1]) // 4, groups[k], int(times[k].sum()), "".join(spelled[begin:end])[:-1], pairs[k], times[k])
            for k, (t, begin, end) in enumerate(zip(texts, [0, *ends], ends, strict=False))]


def _whole(parts: list[Segment]) -> Segment:
    """One segment for all of a document."""
    if len(parts) == 1:
        return parts[0]
    if not parts:
        return Segment(0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int32))
    pairs, at = np.unique(np.concatenate([p.pairs for p in parts]), return_inverse=True)
    times = np.bincount(at, np.concatenate([p.times for p in parts])).astype(np.int32)
    sums = (sum(getattr(p, name) for p in parts) for name in ("n_a", "n_b", "n_groups", "n_links"))
    return Segment(*sums, ";".join(p.groups for p in parts), pairs, times)


_KNOWN: dict[tuple[str, str], TwoVocabularies] = {}
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


def _lists(values: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum([len(v) for v in values])]), pa.int32()), pa.array(np.concatenate(values)))


def _align(batches: Iterator[pa.RecordBatch], paths: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """Align documents in chunks of a bounded number of tokens; a worker process keeps its vocabularies between tasks."""
    known = _KNOWN.get(paths) or _KNOWN.setdefault(paths, TwoVocabularies(*paths))
    docs: list[tuple[int, list[Segment]]] = []  # documents read so far and not yet returned
    waiting: list[tuple[int, tuple[bytes, bytes]]] = []  # a document's place in docs, ids

    def align() -> None:
        if waiting:
            for (doc, _), found in zip(waiting, align_segments([ids for _, ids in waiting], known), strict=True):
                docs[doc][1].append(found)
            waiting.clear()

    def rows() -> pa.RecordBatch:
        found = [_whole(parts) for _, parts in docs]
        counts = [pa.array([getattr(s, name) for s in found], pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")]
        columns = [pa.array([doc for doc, _ in docs], pa.int64()), *counts, pa.array([s.groups for s in found], pa.string()),
                   _lists([s.pairs for s in found]), _lists([s.times for s in found])]
        docs.clear()
        return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in ALIGNED.split(", ")])

    for batch in batches:
        size = 0
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            words = CUT.split(text.as_py() or "")
            docs.append((doc, []))
            if words == [""]:
                continue
            for first in range(0, len(words), SEGMENT_WORDS):
                ids = known.encode(words[first:first + SEGMENT_WORDS])
                if ids is None:  # the whole document has no tokens
                    docs[-1][1].clear()
                    waiting[:] = [w for w in waiting if w[0] != len(docs) - 1]
                    break
                waiting.append((len(docs) - 1, ids))
                size += len(ids[0]) // 4
                if size > CHUNK_TOKENS:
                    align()
                    size = 0
            if not waiting:
                yield rows()
        align()
        if docs:
            yield rows()


def align_documents(docs: DataFrame, path_a: str, path_b: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's groups and links.

    ``groups`` holds the ids of A and B, as in ``a1,a2|b1;a3|b2,b3``. ``pairs`` are the different linked id pairs, A's id in the
    upper 32 bits and B's in the lower ones, and ``times`` how many links each has.
    """
    return map_arrow(docs.select(F.col(key).cast("long"), text), lambda b: _align(b, (path_a, path_b)), ALIGNED)


def linked_ids(aligned_docs: DataFrame) -> DataFrame:
    """(pair, documents, best): how many documents hold each id pair, and whether no pair of its A id is held by more."""
    held = written(aligned_docs.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents")), "pairs")
    id_a = F.shiftright("pair", 32).alias("id_a")
    most = held.groupBy(id_a).agg(F.max("documents").alias("most"))
    return written(held.select("*", id_a).join(most, "id_a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best")), "links")


def weigh_links(aligned_docs: DataFrame) -> DataFrame:
    """Replace ``pairs`` and ``times`` by ``n_best``, how many links are their A id's most common one, and ``count_sum``.

    The latter sums, over a document's links, how many documents hold the same id pair.
    """
    stored = written(aligned_docs.withColumn("_row", F.monotonically_increasing_id()), "aligned", compression="zstd")
    links = linked_ids(stored)
    if links.count() <= BROADCAST_PAIRS:
        links = F.broadcast(links)
    rows = stored.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("_row", F.col("link.pairs").alias("pair"), "link.times")
    sums = rows.join(links, "pair").groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                                        F.sum(F.col("documents") * F.col("times")).alias("count_sum"))
    filled = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    return stored.join(sums, "_row", "left").select(*[c for c in aligned_docs.columns if c not in ("pairs", "times")], *filled)
