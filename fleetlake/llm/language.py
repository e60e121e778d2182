"""Name the language of texts with a small recurrent network over their bytes.

A bidirectional gated recurrent network reads every byte of a text, in
stretches of a fixed length, and gives each position a chance of each language.
A document's chances are the means over its positions. The network is written
in numpy and trained by backpropagation through time on passages of a bounded
number of labelled documents per language; prediction covers every byte of
every document.

Null texts and texts without a letter are "und" with score 0, and so is every
text if there was nothing to learn from. Rows without a label are not learned
from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.common import find_package
from fleetlake.llm.hashing import chunks

#: Units of each direction; bytes read in one go; rows worked on at once.
UNITS, STRETCH, ROWS = 10, 192, 2048
UNKNOWN = "und"


@dataclass
class Network:
    """Weights for reading forward and backward: ``read`` per byte, ``again`` on the state, ``label`` to languages.

    The three parts of ``read`` and ``again`` are the update gate, the reset gate and the new state. Gates and
    states are straight lines cut off at their limits, which costs far less than exponentials.
    """

    languages: list[str]
    read: np.ndarray
    again: np.ndarray
    label: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], seed: int = 0) -> Network:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        read = draw(2, 256, 3 * UNITS)
        read[:, :, :UNITS] += 1.0  # keep most of the state at first
        return cls(languages, read, draw(2, UNITS, 3 * UNITS), draw(2, UNITS, len(languages)), np.zeros(len(languages), np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.read, self.again, self.label, self.bias]

    def states(self, text: np.ndarray, way: int, keep: bool = False) -> tuple[np.ndarray, list]:
        """State after each byte of ``text`` (length x rows) in one direction, and what training needs."""
        h = np.zeros((text.shape[1], UNITS), np.float32)
        out, kept = np.empty((*text.shape, UNITS), np.float32), []
        read, again = self.read[way], self.again[way]
        for t in range(len(text)) if way == 0 else range(len(text) - 1, -1, -1):
            x, u = read.take(text[t], axis=0), h @ again
            gates = x[:, :2 * UNITS] + u[:, :2 * UNITS]
            gates *= 0.25
            gates += 0.5
            np.clip(gates, 0, 1, out=gates)
            hold, reset = gates[:, :UNITS], gates[:, UNITS:]
            new = reset * u[:, 2 * UNITS:]
            new += x[:, 2 * UNITS:]
            np.clip(new, -1, 1, out=new)
            if keep:
                kept.append((t, h, gates, u[:, 2 * UNITS:], new))
            h = new + hold * (h - new)
            out[t] = h
        return out, kept

    def chances(self, text: np.ndarray) -> np.ndarray:
        """Chance of each language at each position."""
        score = self.states(text, 0)[0] @ self.label[0]
        score += self.states(text, 1)[0] @ self.label[1]
        score += self.bias
        score -= score.max(axis=2, keepdims=True)
        np.exp(score, out=score)
        score /= score.sum(axis=2, keepdims=True)
        return score

    def gradients(self, text: np.ndarray, language: np.ndarray) -> tuple[list[np.ndarray], float]:
        """Of the mean log-loss over all positions, back through time; and the share of positions labelled right."""
        grads = [np.zeros_like(w) for w in self.weights()]
        ways = [self.states(text, way, keep=True) for way in (0, 1)]
        score = ways[0][0] @ self.label[0] + ways[1][0] @ self.label[1] + self.bias
        right = float((score.argmax(axis=2) == language).mean())
        score = np.exp(score - score.max(axis=2, keepdims=True))
        score /= score.sum(axis=2, keepdims=True)
        score[:, np.arange(len(language)), language] -= 1
        score /= text.size
        grads[3] += score.sum(axis=(0, 1))
        for way, (states, kept) in enumerate(ways):
            grads[2][way] = np.einsum("tbh,tbl->hl", states, score, optimize=True)
            from_label = score @ self.label[way].T
            later = np.zeros((text.shape[1], UNITS), np.float32)
            for t, h, gates, u_new, new in reversed(kept):
                dh = from_label[t] + later
                hold, reset = gates[:, :UNITS], gates[:, UNITS:]
                d_new = dh * (1 - hold) * (np.abs(new) < 1)
                d_gates = np.concatenate([dh * (h - new), d_new * u_new], axis=1) * 0.25 * ((gates > 0) & (gates < 1))
                d_read = np.concatenate([d_gates, d_new], axis=1)
                d_again = np.concatenate([d_gates, d_new * reset], axis=1)
                np.add.at(grads[0][way], text[t], d_read)
                grads[1][way] += h.T @ d_again
                later = dh * hold + d_again @ self.again[way].T
        return grads, right

    def fit(self, passages: list[bytes], language: np.ndarray, steps: int = 400, rows: int = 256, length: int = 48, rate: float = 0.02, seed: int = 0) -> None:
        """Adam over random stretches of the passages, every language as often as any other."""
        rng = np.random.default_rng(seed)
        by_language = [np.flatnonzero(language == k) for k in range(len(self.languages))]
        first, second = ([np.zeros_like(w) for w in self.weights()] for _ in range(2))
        for step in range(1, steps + 1):
            picked = np.array([rng.choice(by_language[k]) for k in rng.integers(len(by_language), size=rows)])
            text = np.full((length, rows), 32, np.uint8)
            for row, i in enumerate(picked):
                start = int(rng.integers(max(1, len(passages[i]) - length + 1)))
                part = np.frombuffer(passages[i][start:start + length], np.uint8)
                text[:len(part), row] = part
            grads, _ = self.gradients(text, language[picked])
            now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for w, g, m, v in zip(self.weights(), grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def trained_on(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 300, letters: int = 600, steps: int = 400) -> Network | None:
    """A network fitted to at most ``per_language`` documents of each language, chosen by a hash.

    Each gives a passage of at most ``letters`` characters from a place chosen by a hash. Languages are the
    labels found; their number, not the corpus, sets the size of what is collected.
    """
    whole = F.col(text)
    start = F.pmod(F.xxhash64(key, F.lit(1)), F.greatest(F.length(whole) - letters, F.lit(1))) + 1
    passages = docs.filter(F.col(lang).isNotNull() & whole.rlike(r"\p{L}")).select(
        F.col(lang).alias("lang"), F.xxhash64(key).alias("_order"), F.substring(whole, start.cast("int"), F.lit(letters)).alias("passage"))
    first = Window.partitionBy("lang").orderBy("_order", "passage")
    rows = passages.withColumn("_n", F.row_number().over(first)).filter(F.col("_n") <= per_language).collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["lang"], r["_n"]))
    languages = sorted({r["lang"] for r in rows})
    network = Network.new(languages)
    network.fit([r["passage"].encode() for r in rows], np.array([languages.index(r["lang"]) for r in rows]), steps)
    return network


def document_chances(network: Network, texts: pa.Array) -> np.ndarray:
    """Mean chance of each language over all bytes of each text."""
    out = np.zeros((len(texts), len(network.languages)))
    for row, data, starts in chunks(texts):
        size = np.diff(starts)
        pieces = -(-size // STRETCH)
        owner = np.repeat(np.arange(len(size)), pieces)
        begin = starts[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STRETCH
        length = np.minimum(STRETCH, starts[owner + 1] - begin)
        order = np.argsort(length, kind="stable")
        data = np.concatenate([data, np.full(STRETCH, 32, np.uint8)])
        for at in range(0, len(order), ROWS):  # of similar lengths, so little is padding
            part = order[at:at + ROWS]
            place = np.arange(length[part].max())[:, None]
            inside = place < length[part]
            text = np.where(inside, data[begin[part] + place], np.uint8(32))
            chance = (network.chances(text) * inside[..., None]).sum(axis=0)
            np.add.at(out, row + owner[part], chance)
        out[row:row + len(size)] /= np.maximum(size, 1)[:, None]
    return out


def identify(docs: DataFrame, network: Network | None, text: str = "text") -> DataFrame:
    """Add ``language``, a struct of the likeliest language (lang) and its mean chance (score)."""
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if network is None:
        return docs.withColumn("language", unknown)
    find_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(network)

    def name(texts: pa.Array) -> pa.Array:
        chance = document_chances(sent.value, texts.fill_null(""))
        best = chance.argmax(axis=1)
        score = np.minimum(chance[np.arange(len(best)), best], 1.0)
        return pa.StructArray.from_arrays([pa.array([sent.value.languages[i] for i in best], pa.string()), pa.array(score)], ["lang", "score"])

    named = docs.withColumn("language", F.arrow_udf(name, "lang string, score double")(F.col(text)))
    known = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return named.withColumn("language", F.when(known, F.col("language")).otherwise(unknown))
