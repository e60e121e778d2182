"""Group the spelling variants of a corpus's words.

Two words are near if they differ by one inserted, deleted or replaced letter.

1. Words are counted over all texts; rare and short ones are left out.
2. One edit leaves a word's first or second half as it was. Words are dealt by
   each half and the length it belongs to, so near words always meet, and a
   block holds words of two adjacent lengths only.
3. In a block, words are rows of letter counts. Products of these matrices give
   the squared distance of all pairs at once. One edit changes it by two at
   most; the pairs left are compared letter by letter.

Blocks are cut into pages of a bounded number of words, which meet in pairs, so
a half that very many words share is no task of its own. Null and empty texts
hold no words; an empty table has no variants.
"""

from __future__ import annotations

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import find_package, written

#: Letters are those of English and the accented ones from U+00C0 to U+00FF.
ACCENTED = range(0xC0, 0x100)
NO_LETTERS = r"[^A-Za-zÀ-ÿ]+"
LETTERS = 26 + len(ACCENTED)
#: Words of a page; rows of words that a task compares at a time; words of a matrix.
PAGE, BUCKET_ROWS, TILE = 8192, 50_000, 1024
#: A variant's form occurs at least so many times as often.
FORM_RATIO = 5


def word_counts(docs: DataFrame, text: str = "text", shortest: int = 6, rarest: int = 5) -> DataFrame:
    """(word, n) of words with at least ``shortest`` letters and ``rarest`` occurrences; only A-Z are lower-cased."""
    runs = docs.select(F.explode(F.split(text, NO_LETTERS)).alias("run")).filter(F.length("run") >= shortest)
    # lower case is spelled out once per distinct run, not per occurrence
    spelled = runs.groupBy("run").agg(F.count("*").alias("n"))
    lower = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return spelled.groupBy(lower.alias("word")).agg(F.sum("n").alias("n")).filter(F.col("n") >= rarest)


def _halves() -> Column:
    """Where a word meets others: for its own length and the one below, the half that an edit may have spared."""
    length, word = F.length("word"), F.col("word")
    keys = []
    for shorter in (length, length - 1):
        first = F.floor(shorter / 2).cast("int")
        second = shorter - first
        keys += [F.struct(shorter.alias("length"), F.lit(False).alias("tail"), F.substring(word, F.lit(1), first).alias("half")),
                 F.struct(shorter.alias("length"), F.lit(True).alias("tail"), F.substring(word, length - second + 1, second).alias("half"))]
    return F.array(*keys)


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each letter stands in each word, one row per word."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    letter = np.where(points < 128, points - ord("a"), points - ACCENTED[0] + 26)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    counts = np.bincount(np.repeat(np.arange(len(words)), sizes) * LETTERS + letter, minlength=len(words) * LETTERS)
    # squares of longer words are not exact in 32 bits
    return counts.reshape(-1, LETTERS).astype(np.float32 if sizes.max(initial=0) < 2000 else np.float64)


def one_edit(a: str, b: str) -> bool:
    """Whether different words, ``b`` as long as ``a`` or one letter longer, are one edit apart."""
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def near_pairs(words: list[str], block: np.ndarray, page: np.ndarray, across: np.ndarray, length: np.ndarray, tail: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of near words that share a block; rows are sorted by block.

    Where a block joins two pages (``across``), only pairs between them count. Words that share both halves
    are reported by the first one alone.
    """
    points = letter_counts(words)
    size = np.fromiter(map(len, words), np.int64, len(words))
    norm = (points * points).sum(axis=1)
    end = np.searchsorted(block, block, "right")
    found = []
    for top in range(0, len(words), TILE):
        rows = slice(top, min(top + TILE, len(words)))
        for left in range(top, int(end[rows.stop - 1]), TILE):
            cols = slice(left, min(left + TILE, int(end[rows.stop - 1])))
            distance = norm[rows, None] + norm[None, cols] - 2 * (points[rows] @ points[cols].T)
            i, j = np.nonzero(distance <= 2)
            i, j = i + top, j + left
            shorter, longer = np.minimum(size[i], size[j]), np.maximum(size[i], size[j])
            close = (i < j) & (block[i] == block[j]) & (shorter == length[i]) & (longer <= shorter + 1) & (~across[i] | (page[i] != page[j]))
            for x, y in zip(i[close].tolist(), j[close].tolist(), strict=True):
                a, b = (x, y) if size[x] <= size[y] else (y, x)
                half = int(size[a]) // 2
                if one_edit(words[a], words[b]) and not (tail[a] and words[a][:half] == words[b][:half]):
                    found.append((a, b))
    return found


NEAR = "word string, n_near long, near_n long, near string"


def _near_in_bucket(table: pa.Table) -> pa.Table:
    """For each word with near ones in this bucket: how many, and the most frequent of them."""
    table = table.sort_by([(c, "ascending") for c in ("half", "low", "high")]).combine_chunks()
    words, n = table.column("word").to_pylist(), table.column("n").to_pylist()
    column = lambda name: table.column(name).to_numpy()
    keys = np.stack([column(c) for c in ("half", "low", "high")])
    block = np.cumsum(np.concatenate([[False], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])) if len(words) else np.zeros(0, np.int64)
    best: dict[str, tuple[int, int, str]] = {}
    for a, b in near_pairs(words, block, column("page"), column("low") != column("high"), column("length"), column("tail")):
        for x, y in ((a, b), (b, a)):
            seen, least, form = best.get(words[x], (0, 0, ""))
            best[words[x]] = (seen + 1, *min((least, form), (-n[y], words[y])))
    rows = [(w, seen, -least, form) for w, (seen, least, form) in best.items()]
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
    return pa.table([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=["word", "n_near", "near_n", "near"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near_n, near): how many near words each word of (word, n) has, and the most frequent one."""
    find_package(words.sparkSession)
    met = words.select("word", F.col("n").cast("long"), F.explode(_halves()).alias("met"))
    met = met.select("word", "n", F.xxhash64("met.*").alias("half"), "met.length", "met.tail")
    sizes = met.groupBy("half").agg(F.count("*").alias("size"))
    crowded = sizes.filter(F.col("size") > PAGE).select("half", F.ceil(F.col("size") / PAGE).cast("int").alias("pages"))
    paged = met.join(crowded, "half", "left").withColumn("pages", F.coalesce("pages", F.lit(1)))
    paged = paged.withColumn("page", F.pmod(F.xxhash64("word"), F.col("pages")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("pages") - 1)).alias("other")
    dealt = paged.select("*", other).select("word", "n", "half", "length", "tail", "page", F.least("page", "other").alias("low"), F.greatest("page", "other").alias("high"))
    buckets = max(1, 4 * words.count() // BUCKET_ROWS)
    bucket = F.pmod(F.xxhash64("half", "low", "high"), F.lit(buckets)).alias("bucket")
    parts = dealt.groupBy(bucket).applyInArrow(_near_in_bucket, NEAR)
    best = F.min(F.struct((-F.col("near_n")).alias("least"), F.col("near"))).alias("best")
    near = parts.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return near.select("word", "n_near", (-F.col("best.least")).alias("near_n"), "best.near")


def spelling_variants(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for words with their counts ``n``.

    A word's form is its most frequent near word (of several, the first in code-point order), if that is
    ``FORM_RATIO`` times as frequent; its root is where following forms ends, which may be the word itself.
    """
    words = written(words.select("word", "n"), "words")
    near = words.join(near_words(words), "word", "left")
    is_form = F.col("near_n") >= FORM_RATIO * F.col("n")
    named = written(near.select("word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                F.when(is_form, F.col("near_n")).alias("form_n")), "forms")
    up = named.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # counts grow by the ratio at each step; every join doubles the steps that a row has gone
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, FORM_RATIO) + 1)))):
        further = up.toDF("root", "next")
        up = written(up.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return named.join(up, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
