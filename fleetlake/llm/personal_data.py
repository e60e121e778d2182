"""Find and mask personal data: e-mail and IP addresses, card and phone numbers.

Fixed patterns find the regular spellings. A linear-chain conditional random
field over word shapes adds the irregular ones (phone numbers without a plus,
cards in dotted groups, spelled-out addresses). It is trained on the small
table ``EXAMPLES`` and decodes many word sequences at once with the Viterbi
algorithm in numpy. Only words near a digit, an @ or "dot" can belong to
personal data, so only those are decoded; texts are read whole.

An added span never overlaps one that a pattern found. Places are code points,
ends exclusive. Null and empty texts have no spans. Words are decoded in
stretches of bounded length that overlap, so memory doesn't grow with a line.
"""

from __future__ import annotations

import re
import zlib
from collections import deque
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import find_package

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
Span = tuple[int, int, str]

#: Labelled lines to train on, made up; {kind:...} marks personal data.
EXAMPLES = """
call {phone:(0171) 555-0199} after six
call me on {phone:0171 555 0199} or write
phone: {phone:555-010-0199}, fax: {phone:555-010-0198}
tel {phone:0049 30 5550 1234} and ask
reach us at {phone:+44 20 5550 1234} today
mobile {phone:+1 (202) 555-0147}.
the number is {phone:202.555.0147} for now
card {card:4111.1111.1111.1111} was charged
pay with {card:4111 1111 1111 1111} now
use {card:5500-0000-0000-0004} please
number {card:4111111111111111} on file
billed to {card:5500/0000/0000/0004} again
write to {email:jane.doe@mail.example} soon
mail {email:jane @ mail.example.org} for more
ask {email:jane at mail dot example} about it
contact {email:info@example.org}, thanks
host {ip:10.0.0.1} is down
from {ip:192.168.10.250} port 443
address {ip:172 . 16 . 0 . 9} failed
in 2024 we sold 15,000 units
version 1.2.3 came out on 2024-05-17
see chapter 12.4 on page 310
about 100 of 250 people at home
it was 7:30 at night, 12 degrees
order 123456 has 3 items for 19.99 each
the years 1998 1999 2000 2001 were good
scores were 12 14 19 22 31 and 40
room 101 at the end of the hall
they met at noon and sat at the table
between 10 and 20 percent in 1990
a total of 1234567 points
figures: 3.14 2.71 1.41
part no. 12-345 fits model 500
lines 10-20 and 30-40
token a1b2c3d4e5f6 expires in 3600 seconds
look at the sky
"""

_WORD = re.compile(r"\S+")
_HINT = re.compile(r"[0-9@]|\bdot\b")
FEATURES, CONTEXT = 1 << 12, 3
#: Most words decoded as one sequence, words shared by neighbouring stretches of a longer one, and words decoded at a time.
STRETCH, SHARED, AT_ONCE = 4096, 128, 1 << 15


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find: leftmost matches of each kind that don't overlap; failing ones are dropped."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            found.append((start, end := m.end(), "email"))
        at = text.find("@", max(at + 1, end))
    found += [(*m.span(), "ip") for m in IP.finditer(text) if _is_ip(m[0])]
    found += [(*m.span(), "card") for m in CARD.finditer(text) if _is_card(m[0])]
    found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= _digits(m[0]) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _digits(text: str) -> int:
    return sum("0" <= c <= "9" for c in text)


def _is_ip(text: str) -> bool:
    parts = [p.lstrip("0") for p in re.findall("[0-9]+", text)]
    return len(parts) == 4 and all(len(p) < 4 and int(p or 0) < 256 for p in parts)


def _is_card(text: str) -> bool:
    """12 to 19 digits with a right Luhn check digit."""
    digits = [int(c) for c in text if "0" <= c <= "9"] if len(text) < 80 else []
    return 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


#: What an added span must hold besides its label.
SOUND = {"email": lambda s: "@" in s and "." in s or " at " in s and " dot " in s, "ip": _is_ip, "card": _is_card,
         "phone": lambda s: 9 <= _digits(s) <= 15 and not _is_ip(s)}


@lru_cache(1 << 14)
def _shape(word: str) -> str:
    """Letters, digits and marks of a word, long runs shortened; "at" and "dot" stand for themselves."""
    if word in ("at", "dot"):
        return word
    kinds = "".join("d" if "0" <= c <= "9" else "a" if c.isalpha() else c for c in word[:40])
    return re.sub(r"(.)\1{4,}", lambda m: m[1] * 5 + ("+" if len(m[0]) > 9 else "") + ("+" if len(m[0]) > 12 else ""), kinds)


def _features(words: list[str]) -> np.ndarray:
    """Hashed features of each word: its shape, its neighbours' shapes and the characters that it holds."""
    shapes = ["<", *[_shape(w) if len(w) <= 40 else "long" for w in words], ">"]
    rows = []
    for before, here, after in zip(shapes, shapes[1:], shapes[2:], strict=False):
        marks = "".join(sorted(set(here)))
        names = (f"0{here}", f"1{before}", f"2{after}", f"3{marks}", f"4{here.count('d')}", f"5{before[-1]}{here[:1]}{after[:1]}")
        rows.append([zlib.crc32(x.encode()) % FEATURES for x in names])
    return np.array(rows, np.int64).reshape(-1, 6)


def _padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences of rows side by side, with their lengths."""
    lengths = np.array([len(s) for s in sequences])
    out = np.full((len(sequences), lengths.max(), *sequences[0].shape[1:]), 0, np.int64)
    for i, s in enumerate(sequences):
        out[i, :len(s)] = s
    return out, lengths


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


class ShapeCrf:
    """A linear chain over the labels "none" and KINDS."""

    def __init__(self, sequences: list[np.ndarray], labels: list[np.ndarray], steps: int = 150, rate: float = 0.5, decay: float = 2e-3):
        """Fit by gradient ascent on the log-likelihood, whose gradient is observed less expected counts."""
        n = len(KINDS) + 1
        self.emit, self.step = np.zeros((FEATURES, n)), np.zeros((n, n))
        x, lengths = _padded(sequences)
        y, _ = _padded(labels)
        inside = np.arange(x.shape[1]) < lengths[:, None]
        moves = inside[:, 1:]
        seen = np.eye(n)[y] * inside[..., None]
        seen_moves = np.zeros((n, n))
        np.add.at(seen_moves, (y[:, :-1][moves], y[:, 1:][moves]), 1)
        sums = [np.full_like(self.emit, 1e-8), np.full_like(self.step, 1e-8)]
        for _ in range(steps):
            score = self.emit[x].sum(axis=2)
            forward, backward = np.zeros_like(score), np.zeros_like(score)
            forward[:, 0] = score[:, 0]
            for t in range(1, x.shape[1]):
                new = _log_sum(forward[:, t - 1, :, None] + self.step, 1) + score[:, t]
                forward[:, t] = np.where(inside[:, t, None], new, forward[:, t - 1])
            total = _log_sum(forward[:, -1], 1)
            for t in range(x.shape[1] - 2, -1, -1):
                new = _log_sum(self.step + (score[:, t + 1] + backward[:, t + 1])[:, None], 2)
                backward[:, t] = np.where(inside[:, t + 1, None], new, 0)
            chance = np.exp(forward + backward - total[:, None, None]) * inside[..., None]
            pair = np.exp(forward[:, :-1, :, None] + self.step + (score[:, 1:] + backward[:, 1:])[:, :, None] - total[:, None, None, None])
            up = np.zeros_like(self.emit)
            np.add.at(up, x, np.repeat((seen - chance)[:, :, None], x.shape[2], axis=2))
            for weights, grad, past in ((self.emit, up - decay * self.emit, sums[0]),
                                        (self.step, seen_moves - (pair * moves[..., None, None]).sum(axis=(0, 1)) - decay * self.step, sums[1])):
                past += grad**2
                weights += rate * grad / np.sqrt(past)

    def decode(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """The likeliest labels of each sequence."""
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(sequences)
        order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
        while order:  # of similar lengths, so little is padding
            rows = max(1, AT_ONCE // max(1, len(sequences[order[0]])))
            part, order = order[:rows], order[rows:]
            x, lengths = _padded([sequences[i] for i in part])
            score = self.emit[x].sum(axis=2)
            best, back = score[:, 0], np.zeros(score.shape, np.int64)
            for t in range(1, x.shape[1]):
                ways = best[:, :, None] + self.step
                inside = (t < lengths)[:, None]
                back[:, t] = np.where(inside, ways.argmax(axis=1), np.arange(score.shape[2]))
                best = np.where(inside, ways.max(axis=1) + score[:, t], best)
            label = best.argmax(axis=1)
            path = np.zeros(x.shape[:2], np.int64)
            for t in range(x.shape[1] - 1, -1, -1):
                path[:, t] = label
                label = back[np.arange(len(part)), t, label]
            for row, i in enumerate(part):
                out[i] = path[row, :lengths[row]]
        return out


@cache
def trained(examples: str = EXAMPLES) -> ShapeCrf:
    """The field fitted to labelled lines; a worker process fits it once."""
    sequences, labels = [], []
    for line in examples.strip().splitlines():
        words, kinds = [], []
        for kind, inside, outside in re.findall(r"\{(\w+):([^}]*)\}|([^{}]+)", line):
            found = _WORD.findall(inside or outside)
            words += found
            kinds += [KINDS.index(kind) + 1 if kind else 0] * len(found)
        sequences.append(_features(words))
        labels.append(np.array(kinds))
    return ShapeCrf(sequences, labels)


def _runs(text: str) -> Iterator[list[re.Match]]:
    """Words within CONTEXT words of a hint in their line, as runs of neighbours."""
    at = 0
    while hint := _HINT.search(text, at):
        start, end = text.rfind("\n", 0, hint.start()) + 1, text.find("\n", hint.start())
        at = end + 1 if end >= 0 else len(text)
        run, before, after = [], deque(maxlen=CONTEXT), 0
        for word in _WORD.finditer(text, start, at):
            if _HINT.search(word[0]):
                run += [*before, word]
                before.clear()
                after = CONTEXT
            elif after:
                run.append(word)
                after -= 1
            else:
                if run and len(before) == CONTEXT:
                    yield run
                    run = []
                before.append(word)
            if len(run) >= STRETCH:
                yield run
                run = run[-SHARED:]
        if run:
            yield run


def _stretches(text: str) -> Iterator[tuple[list[re.Match], int, int]]:
    """Runs with the places in the text between which their spans may start.

    Where a long run was cut, each side decides over half of the shared words.
    """
    low, run = 0, None
    for new in chain(_runs(text), [None]):
        if run:
            cut = new is not None and new[0].start() <= run[-1].start()
            high = run[-SHARED // 2].start() if cut else len(text)
            yield run, low, high
            low = high if cut else 0
        run = new


def learned_spans(text: str, run: list[re.Match], path: np.ndarray, low: int, high: int, taken: np.ndarray) -> list[Span]:
    """Spans of equally labelled neighbours that are sound and start in [low, high); ``taken`` marks characters in other spans."""
    found = []
    cuts = [0, *(np.flatnonzero(path[1:] != path[:-1]) + 1).tolist(), len(path)]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if path[a] and low <= run[a].start() < high:
            kind, start, end = KINDS[path[a] - 1], run[a].start(), run[b - 1].end()
            while start < end and not (text[start].isalnum() or text[start] in "(+"):
                start += 1
            while end > start and not text[end - 1].isalnum():
                end -= 1
            if start < end and SOUND[kind](text[start:end]) and not taken[start:end].any():
                found.append((start, end, kind))
                taken[start:end] = True
    return found


def added_spans(texts: list[str | None], base: list[list[Span]]) -> list[list[Span]]:
    """What the trained field finds in each text clear of its base spans, AT_ONCE words or one stretch more at a time."""
    found: list[list[Span]] = [[] for _ in texts]
    waiting, n_words, taken = [], 0, {}

    def decode() -> None:
        labels = trained().decode([features for *_, features in waiting])
        for (row, run, low, high, _), path in zip(waiting, labels, strict=True):
            if path.any():
                if row not in taken:
                    taken.clear()
                    taken[row] = np.zeros(len(texts[row]), bool)
                    for start, end, _ in base[row] + found[row]:
                        taken[row][start:end] = True
                found[row] += learned_spans(texts[row], run, path, low, high, taken[row])
        waiting.clear()

    for row, text in enumerate(texts):
        for run, low, high in _stretches(text or ""):
            waiting.append((row, run, low, high, _features([m[0] for m in run])))
            n_words += len(run)
            if n_words >= AT_ONCE:
                decode()
                n_words = 0
    if waiting:
        decode()
    return found


SPANS = "array<struct<start:long,end:long,kind:string>>"


def find_spans(texts: pa.Array) -> pa.Array:
    """A struct of pattern spans (base) and all spans (spans) for each text, both by start and then kind."""
    texts = texts.to_pylist()
    base = [pattern_spans(text) if text and _HINT.search(text) else [] for text in texts]
    spans = [fixed + added for fixed, added in zip(base, added_spans(texts, base), strict=True)]
    item = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
    as_array = lambda rows: pa.array([[dict(zip(("start", "end", "kind"), s, strict=True)) for s in sorted(r, key=lambda s: (s[0], KINDS.index(s[2])))] for r in rows], item)
    return pa.StructArray.from_arrays([as_array(base), as_array(spans)], ["base", "spans"])


def personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``found``, the spans of each document: base (by pattern) and spans (all)."""
    find_package(docs.sparkSession)
    return docs.withColumn("found", F.arrow_udf(find_spans, f"base {SPANS}, spans {SPANS}")(F.col(text)))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans are masked as one."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def step(done: Column, span: Column) -> Column:
        before = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        new = F.concat(done["out"], before, F.lit("<"), span["kind"], F.lit(">"))
        return F.struct(F.when(span["start"] >= done["at"], new).otherwise(done["out"]).alias("out"), F.greatest(done["at"], span["end"]).alias("at"))

    whole = F.aggregate(spans, start, step, lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
