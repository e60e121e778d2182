"""Spelling variants, aligned tokens and shards against plain-Python versions, on small rows that include odd ones."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetlake.llm import alignment, sharding, spelling

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
DOCS = "doc_id long, text string, source string, row int"


def _near(a: str, b: str) -> bool:
    """One edit apart, by trying all edits of the shorter word."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _variants(counts: dict[str, int]) -> set[tuple]:
    near = {w: [x for x in counts if _near(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best is not None and counts[best] >= 5 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


@pytest.mark.parametrize("page", [spelling.PAGE, 7])
def test_spelling_variants(spark, monkeypatch, page):
    """Words a few edits from each other, among them a chain of ever more frequent ones; small pages split every block."""
    monkeypatch.setattr(spelling, "PAGE", page)
    monkeypatch.setattr(spelling, "BUCKET_ROWS", 300)
    rng = random.Random(3)
    counts = {"a" * 3000: 9, "a" * 3001: 50, "chain1": 5, "chain2": 25, "chainb2": 125, "chainb3c": 7, "chainb2c": 700}
    for base in ("kitchen", "wörterßuch", "ananas", "committee"):
        for _ in range(60):
            w = list(base)
            for _ in range(rng.randint(0, 2)):
                at = rng.randrange(len(w))
                w[at:at + rng.randint(0, 1)] = rng.choice(["", "n", "é", "t"])
            if len(w := "".join(w)) >= 6:
                counts[w] = rng.choice([5, 6, 30, 31, 200, 1000])
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n int"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(_variants(counts), key=str)


def test_word_counts(spark):
    texts = ["Straße straße ÉCOLE École-école", None, "", "Letter letter LETTER let3letter\tletters", "letter×letter letter÷"] * 3
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    got = spelling.word_counts(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert {r.word: r.n for r in got.collect()} == {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}


def test_no_words(spark):
    assert spelling.spelling_variants(spelling.word_counts(spark.createDataFrame([], DOCS))).count() == 0


def _texts() -> list[str | None]:
    """Made-up texts with runs of spaces, line ends, special tokens, many scripts and characters that a vocabulary may change."""
    rng = random.Random(11)
    words = ["the", "internationalization", "Überraschung", "don't", "x1y2", "1234567", "日本語", "🙂", "é", "<|endoftext|>", "<s>", "...", "naïve", " ", "foo_bar(baz)"]
    gaps = [" "] * 12 + ["  ", "\n", "\n\n", " \n ", "\t", ""]
    mixed = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(n)) for n in (1, 2, 5, 40, 400, 3000)]
    return [*mixed, None, "", " ", "  leading", "trailing ", "a▁b is changed", "good a▁b", "x" * 5000, *mixed[:2]]


@pytest.mark.parametrize("broadcast", [True, False])
def test_aligned_tokens(spark, monkeypatch, broadcast):
    """Against whole texts tokenised at once, with links that are sent to all executors or joined."""
    import sentencepiece
    from tokenizers import Tokenizer
    a, b = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    chars = [*range(33, 127), *range(161, 173), *range(174, 256)]
    to_byte = {chr(c): c for c in chars} | {chr(256 + n): c for n, c in enumerate(c for c in range(256) if c not in chars)}
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    want, held, links = [], Counter(), []
    for text in _texts():
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        bytes_a, bytes_b = [bytes(to_byte[c] for c in a.id_to_token(i)) for i in ids_a], [piece(i) for i in ids_b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == b" " + text.encode():
            ids_a, ids_b, bytes_a, bytes_b = [], [], [], []
        ends_a, ends_b = (np.cumsum([len(x) for x in side]).astype(int).tolist() for side in (bytes_a, bytes_b))
        both, side = sorted(set(ends_a) & set(ends_b)), lambda ids, ends, lo, hi: ",".join(str(i) for i, e in zip(ids, ends, strict=True) if lo < e <= hi)
        groups = ";".join(f"{side(ids_a, ends_a, lo, hi)}|{side(ids_b, ends_b, lo, hi)}" for lo, hi in zip([0, *both], both, strict=False))
        owner = [[i for i, x in zip(ids, tokens, strict=True) for _ in x] for ids, tokens in ((ids_a, bytes_a), (ids_b, bytes_b))]
        at = [[n for n, x in enumerate(tokens) for _ in x] for tokens in (bytes_a, bytes_b)]
        links.append([(x, y) for x, y, _, _ in dict.fromkeys(zip(*owner, *at, strict=True))])
        held.update(set(links[-1]))
        want.append([len(ids_a), len(ids_b), len(both), len(links[-1]), groups])
    most = defaultdict(int)
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    for row, found in zip(want, links, strict=True):
        row += [sum(held[p] == most[p[0]] for p in found), sum(held[p] for p in found)]
    if not broadcast:
        monkeypatch.setattr(alignment, "BROADCAST_PAIRS", 0)
    docs = spark.createDataFrame([(i, t, None, i) for i, t in enumerate(_texts())], DOCS).repartition(2)
    found = alignment.align_documents(docs, *PATHS)
    got = {r.doc_id: [r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum] for r in alignment.weigh_links(found).collect()}
    assert got == dict(enumerate(want))


def test_segments_join(monkeypatch):
    """A text aligned in many segments gives what it gives in one."""
    import pyarrow as pa
    texts = _texts()
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts)), pa.int64()), pa.array(texts, pa.string())], ["doc_id", "text"])
    run = lambda: {r["doc_id"]: r for b in alignment._align(iter([batch]), tuple(PATHS)) for r in b.to_pylist()}
    whole = run()
    for name, size in (("SEGMENT_WORDS", 3), ("CHUNK_TOKENS", 50), ("KEPT_WORDS", 4)):
        monkeypatch.setattr(alignment, name, size)
    assert run() == whole


def test_alignment_of_nothing(spark):
    assert alignment.weigh_links(alignment.align_documents(spark.createDataFrame([], DOCS), *PATHS)).count() == 0


def test_shards_hold_the_mixture(spark):
    """A hot source, a null one, small ones, and equal rows."""
    rng = random.Random(2)
    rows = [(i, str(i), rng.choice(["hot"] * 6 + ["a", "b", None]), 0) for i in range(997)] + [(None, None, "same", 0)] * 50 + [(5000 + i, "", f"one{i}", 0) for i in range(20)]
    table = spark.createDataFrame(rows, DOCS).repartition(5)
    got = sharding.interleaved(table, 8).collect()
    assert sorted((r[:4] for r in got), key=str) == sorted(rows, key=str)
    shards = defaultdict(list)
    for r in got:
        shards[r.shard].append(r)
    sizes = [len(s) for s in shards.values()]
    assert len(shards) == 8 and max(sizes) - min(sizes) <= 1
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    off = {(source, k): sum(r.source == source for r in s) - n / 8 for source, n in Counter(r[2] for r in rows).items() for k, s in shards.items()}
    assert max(map(abs, off.values())) <= 4, off
    again = sharding.interleaved(table.repartition(2), 8).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, again), key=str)


def test_shards_as_files(spark, scratch_dir):
    rows = [(i, str(i), "s", 0) for i in range(30)]
    sharding.write_shards(sharding.interleaved(spark.createDataFrame(rows, DOCS), 4), f"{scratch_dir}/shards")
    back = spark.read.parquet(f"{scratch_dir}/shards")
    assert sorted((r.doc_id, r.text) for r in back.collect()) == [r[:2] for r in rows]
    assert sorted(os.path.basename(p) for p in os.listdir(f"{scratch_dir}/shards") if "=" in p) == [f"shard={k}" for k in range(4)]


@pytest.mark.parametrize("rows", [[], [(1, None, None, 0)]])
def test_few_rows_for_shards(spark, rows):
    assert [(r.shard, r.slot) for r in sharding.interleaved(spark.createDataFrame(rows, DOCS), 8).collect()] == [(0, 0)] * len(rows)
