"""Operators over documents against plain-Python versions, on small rows that include odd ones."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.llm import jaccard, language, licenses, mixing, packing, personal_data, quality, repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _texts() -> list[str | None]:
    """Made-up texts: near and exact copies, a shared passage, personal data, notices, empty, very long and null ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgéß", k=rng.randint(2, 8))) for _ in range(400)]
    make = lambda n: " ".join(rng.choices(words, k=n))
    base = make(300).split()
    near = [" ".join(base[:i * 9] + [f"new{i}"] + base[i * 9 + 1:]) for i in range(25)]
    passage = make(60)
    odd = [None, "", " \n\t ", "one", "One", "two words", "a " * 3000, make(9000), "x" * 1000, "€\U0001F600 " * 40]
    data = ["write to a.b@c.example or +1 (202) 555-0147, card 4111 1111 1111 1111 at 10.0.0.255",
            "a@b a@b.c-d@e.f 1.2.3.4.5 999.1.1.1 4111111111111112 +12 34", "Released under the MIT License.\nmit license", "GENERAL PUBLIC\nLicense apache-license",
            "an end<|endoftext|>in a word, <|endoftext|>. and <|startoftext|>, alone"]
    return near + near[:3] + [f"{make(40)} {passage} {make(30)}" for _ in range(12)] + odd + data + odd[:4] + [make(80) + "\nline\nline\n" + make(5)]


@pytest.fixture(scope="module")
def docs(spark):
    """Every text with an id of its own; a column named like an operator's inner one is carried along."""
    rows = [(i, t, "en" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", None, i) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def _sets(texts, size):
    out = {}
    for i, t in texts.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t))
        out[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    return out


def test_similar_documents_reads_each_text_three_times(spark):
    """Once for its set and the counts of keys, once to meet others, once for the texts that are compared."""
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def text(i):
        read.add(1)
        return " ".join(f"w{i // 2}x{k}" for k in range(40 + i % 2))

    docs = spark.range(60).select(F.col("id").alias("doc_id"), text("id").alias("text"))
    assert {r.component for r in jaccard.similar_documents(docs, 3, 90).collect()} == set(range(0, 60, 2))
    assert read.value <= 3 * 60


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_documents(docs, texts, size, percent):
    sets = _sets(texts, size)
    up = {i: i for i in sets}

    def root(x):
        while up[x] != x:
            x = up[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                up[y] = x
    got = {r.key: (r.n_shingles, r.component) for r in jaccard.similar_documents(docs, size, percent).collect()}
    assert got == {i: (len(s), root(i)) for i, s in sets.items()}


def test_repeats_are_removed(docs, texts):
    data = {i: t.encode() for i, t in texts.items()}
    seen = Counter(b[k:k + 200] for b in data.values() for k in range(len(b) - 199))
    for r in repeats.without_repeats(docs).collect():
        b = data[r.doc_id]
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 199):
            if seen[b[k:k + 200]] > 1:
                gone[k:k + 200] = True
        runs = int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if b else 0
        kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        assert tuple(r.repeats)[:4] == (len(b), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())


def test_personal_data(docs, texts):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def sound(kind, s):
        d = [int(c) for c in s if c.isdigit()]
        luhn = sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(reversed(d))) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in s.split(".")), "card": 12 <= len(d) <= 19 and luhn, "phone": 9 <= len(d) <= 15}[kind]

    for r in personal_data.personal_data(docs).collect():
        want = sorted((m.start(), list(patterns).index(k), m.end()) for k, p in patterns.items() for m in re.finditer(p, texts[r.doc_id]) if sound(k, m[0]))
        assert [(s.start, list(patterns).index(s.kind), s.end) for s in r.found.base] == want
        assert {tuple(s) for s in r.found.base} <= {tuple(s) for s in r.found.spans}


def test_a_long_line_is_decoded_in_stretches(spark):
    """A made-up line too long for one stretch gives the spans of its parts."""
    part = "tel 0171 555 0199 or card 4111.1111.1111.1111 in 2024, 12 of 31 " + "plain words " * 3
    n = 3 * personal_data.STRETCH // len(part.split())
    short, long = (r[0] for r in personal_data.personal_data(spark.createDataFrame([(part,), (part * n,)], "text string")).select("found.spans").collect())
    assert len(short) == 2
    assert [(s.start, s.end, s.kind) for s in long] == [(s.start + i * len(part), s.end + i * len(part), s.kind) for i in range(n) for s in short]


def test_learned_personal_data_and_masks(spark):
    """Lines made up for this test; the first two are spelled as no pattern allows."""
    rows = [(1, "call (0171) 555-0123 now"), (2, "card 5500.0000.0000.0004 was used"), (3, "in 2021 we had 12,500 visitors"), (4, "ask x@y.example!")]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id int, text string"))
    got = [r[0] for r in found.orderBy("doc_id").select(personal_data.masked(F.col("text"), F.col("found.spans"))).collect()]
    assert got == ["call <phone> now", "card <card> was used", rows[2][1], "ask <email>!"]


def test_packing(docs, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = {}
    for i, t in texts.items():
        ids = np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 0], "<u4")
        for n, at in enumerate(range(0, len(ids), 2048)):
            want[i, n] = at, len(ids[at:at + 2048]), zlib.crc32(ids[at:at + 2048].tobytes())
    rows = packing.pack_documents(docs, TOKENIZER).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    least = max(sum(r.length for r in rows) / 2048, sum(r.length > 1024 for r in rows))  # no two of the latter fit together
    assert max(ends.values()) <= 2048 and len(ends) <= least + 1


def test_language_by_held_out_accuracy(spark):
    """Two made-up languages that differ in their endings."""
    rng = random.Random(1)
    make = lambda ends: " ".join("".join(rng.choices("abdefgiklmnoprstu", k=rng.randint(1, 5))) + rng.choice(ends) for _ in range(60))
    rows = [(i, make(["ung", "heit", "ä"] if i % 2 else ["tion", "ous", "é"]), "a" if i % 2 else "b") for i in range(120)]
    odd = [(200, None, "a"), (201, "12 34 !", "b"), (202, "", None)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language.trained_on(table.filter("doc_id < 60"), steps=150)
    got = {r.doc_id: r for r in language.identify(table, model).collect()}
    assert np.mean([got[i].language.lang == got[i].lang for i in range(60, 120)]) >= 0.95
    assert {tuple(got[i].language) for i in (200, 201, 202)} == {("und", 0.0)}
    assert language.trained_on(table.filter("doc_id > 500")) is None
    assert {r.language.lang for r in language.identify(table, None).collect()} == {"und"}


def test_mixing(docs, texts):
    mix = mixing.Mix()
    rows = mixing.mixed_sizes(docs, mix).collect()
    assert {r.key: r["size"] for r in rows} == {i: len(WORD.findall(t)) for i, t in texts.items()}
    sizes = {r.source: r.source_size for r in rows}
    order = sorted(sizes, key=lambda s: (s is None, s))
    weights, held = dict(zip(order, [3, 1, 2] * len(order), strict=False)), {}
    while True:  # hold sources at twice their size until none is above
        free = {s: w for s, w in weights.items() if s not in held}
        level = (1.5 * sum(sizes.values()) - sum(held.values())) / sum(free.values()) if free else 0
        above = {s: 2.0 * sizes[s] for s, w in free.items() if w * level > 2 * sizes[s]}
        if not above:
            break
        held |= above
    assert {r.source: pytest.approx(r.target) for r in rows} == {s: held.get(s, weights[s] * level) for s in sizes}
    assert all(0 <= r.copies <= 2 for r in rows)
    assert mixing.mix_documents(docs, mix).count() == sum(r.copies for r in rows)  # the same draws again
    assert mixing.mix_documents(docs, mix).columns == docs.columns


def test_licenses(docs, texts):
    gap, phrases = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    for r in licenses.scan_licenses(docs).collect():
        w = gap.findall(re.sub("[A-Z]", lambda m: m[0].lower(), texts[r["row"].doc_id]))
        assert r.n_words == len(w)
        assert [tuple(p) for p in r.places] == [(i, name) for i in range(len(w)) for p, name in phrases.items() if tuple(w[i:i + len(p)]) == p]


def test_notices_match_brute_force(spark):
    """Made-up texts that quote notices whole, in part, over several lines or not at all."""
    bsd = "Redistribution and use in source and binary\nforms, with or without\nmodification, are permitted"
    texts = ["Released under the MIT License.", "released under MIT", "x Licensed under CC BY-NC 4.0 y", "Licensed under CC BY 4.0", "Licensed under the Apache License 2.0",
             "The tool was released under the Apache License.", "the the the", "", None, bsd, "word " * 71 + bsd + " word" * 50]
    texts.append("\n".join(t or "" for t in texts))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = lambda t: re.findall("[a-z0-9]+", (t or "").lower())
    longest = max(len(words(n)) for ns in licenses.NOTICES.values() for n in ns)
    want = set()
    for i, t in enumerate(texts):
        for start in range(0, max(len(words(t)) - longest, 1), longest):
            block = set(words(t)[start:start + 2 * longest])
            for label, n in ((label, set(words(n))) for label, ns in licenses.NOTICES.items() for n in ns):
                name = set(label.split("-"))
                if len(block & n) >= 0.8 * len(n) and (name <= block or not name <= n):
                    want.add((i, label))
    got = {(r._key, r.label) for r in licenses.notice_matches(table).collect()}
    assert got == want
    assert {(0, "mit"), (4, "apache"), (9, "bsd"), (10, "bsd")} <= got and not {(3, "cc-by-nc"), (5, "mit")} & got


def test_quality(docs, texts):
    got = quality.judge(docs).collect()
    for r in got:
        t, w = texts[r.doc_id], WORD.findall(texts[r.doc_id])
        windows = Counter(zip(w, w[1:], w[2:], strict=False))
        repeated = {i + k for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        m = r.measures
        assert (m.w.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.w.n_repeat_words) == (
            len(w), sum(map(len, w)), sum(t.count(c) for c in quality.SYMBOLS), len(lines) - len(set(lines)), len(repeated))
        assert r.failed_rule is not None or (len(w) >= 50 and 2 * len(repeated) <= len(w))


@pytest.mark.parametrize("apply", [
    lambda d: jaccard.similar_documents(d, 3, 90), repeats.without_repeats, personal_data.personal_data, mixing.mix_documents, licenses.scan_licenses,
    quality.judge, lambda d: packing.pack_documents(d, TOKENIZER), lambda d: language.identify(d, language.trained_on(d))])
def test_empty_tables(spark, apply):
    assert apply(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize(("percent", "different"), [(80, 3_000_000), (90, 30_000)])
def test_chance_matches_do_not_join_documents(percent, different):
    """Unrelated sets that each share single shingles with others, in a corpus where no key's count stands out."""
    rng = np.random.default_rng(3)
    sizes = np.full(600, 300)
    pool = rng.integers(0, 1 << 52, different, dtype=np.uint64)
    sets = np.concatenate([np.sort(pool[rng.integers(0, different, n)]) for n in sizes])
    keys, owner = jaccard.block_keys(sets, sizes, percent, np.full(jaccard.CELLS, 50, np.uint32))
    times = Counter(keys.tolist())
    met = {o for k, o in zip(keys.tolist(), owner.tolist(), strict=True) if times[k] > 1}
    assert len(met) < 200
