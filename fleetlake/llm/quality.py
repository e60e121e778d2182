"""Quality rules for documents, applied as a cascade that stops at the first failure.

Every measure is a DataFrame expression over the whole text. The rules' order
comes from a sample: each rule's running time and its share of rejected rows,
most rejections per second first. A document fails if any rule rejects it, so
the order changes only the time taken, never the verdict.

Null and empty texts have no words and fail the word minimum. Extra columns
are carried along; an empty table gives an empty result.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import SPACES, WORD, let, words

SYMBOLS = "#*$%&|<>"


def word_chars(text: Column) -> Column:
    """Characters in words."""
    return F.length(F.translate(text, SPACES, "")).cast("long")


def symbol_count(text: Column) -> Column:
    """Characters of SYMBOLS."""
    return (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(word_array: Column) -> Column:
    """Words within three-word windows that occur twice or more in the text.

    Each window becomes one long: its hash in the high bits, its place in the
    low ones. After a sort, equal windows are neighbours; neighbours count
    only if their words are equal too.
    """
    def hashed(w: Column) -> Column:
        bits = F.length(F.bin(F.size(w)))
        h = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.call_function(
            "shiftleft", F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)), bits).bitwiseOR(i.cast("long")))
        return let(F.struct(F.sort_array(h).alias("h"), bits.alias("bits")), lambda s: covered(w, s["h"], s["bits"]))

    def covered(w: Column, h: Column, bits: Column) -> Column:
        place = lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1).cast("int")

        def same(x: Column, y: Column) -> Column:
            high = F.call_function("shiftrightunsigned", x.bitwiseXOR(y), bits) == 0
            return high & F.forall(F.array(F.lit(0), F.lit(1), F.lit(2)), lambda k: F.get(w, place(x) + k) == F.get(w, place(y) + k))

        twins = F.filter(h, lambda x, i: F.coalesce(same(x, F.get(h, i + 1)), F.lit(False))
                         | F.coalesce(F.when(i > 0, same(x, F.get(h, i - 1))), F.lit(False)))
        starts = F.sort_array(F.transform(twins, place))
        return let(starts, lambda p: F.aggregate(F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))),
                                                 F.lit(0), lambda a, b: a + b))

    return F.when(F.size(word_array) < 4, F.lit(0)).otherwise(let(word_array, hashed)).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``measures``, a struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    whole = F.coalesce(F.col(text), F.lit(""))
    counted = let(words(whole), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    return docs.withColumn("measures", F.struct(
        counted.alias("w"), word_chars(whole).alias("word_chars"), symbol_count(whole).alias("n_symbols"), duplicate_lines(whole).alias("n_dup_lines")))


def default_rules(text: str = "text") -> dict[str, Column]:
    """Each rule is true for a document that it rejects; limits after common web-text filters."""
    m, whole = F.col("measures"), F.coalesce(F.col(text), F.lit(""))
    n = F.greatest(m["w"]["n_words"], F.lit(1))
    letters = F.length(F.regexp_replace(whole, r"\P{L}+", ""))
    return {
        "few_words": m["w"]["n_words"] < 50,
        "repeats": 100 * m["w"]["n_repeat_words"] > 50 * m["w"]["n_words"],
        "symbols": 10 * m["n_symbols"] > n,
        "word_length": (m["word_chars"] < 2 * n) | (m["word_chars"] > 20 * n),
        "lines": 10 * m["n_dup_lines"] > 3 * F.size(F.split(whole, "\n")),
        "capitals": 2 * F.length(F.regexp_replace(whole, r"\P{Lu}+", "")) > letters,
        "letters": 2 * letters < m["word_chars"],
    }


def ordered_rules(measured: DataFrame, rules: Mapping[str, Column], sample_rows: int = 500) -> list[str]:
    """Rule names by rejections per second on a sample of at most ``sample_rows`` rows."""
    sample = measured.limit(sample_rows).persist()
    try:
        n, worth = max(1, sample.count()), {}
        for name, rule in rules.items():
            began = time.monotonic()
            rejected = sample.agg(F.count_if(rule)).first()[0]
            worth[name] = (rejected / n) / (time.monotonic() - began)
    finally:
        sample.unpersist()
    return sorted(worth, key=worth.get, reverse=True)


def first_failure(rules: Mapping[str, Column], order: list[str]) -> Column:
    """Name of the first rule that rejects the row, else null; later rules are not evaluated."""
    found = F.when(rules[order[0]], order[0])
    for name in order[1:]:
        found = found.when(rules[name], name)
    return found


def judge(docs: DataFrame, text: str = "text", rules: Mapping[str, Column] | None = None, sample_rows: int = 500) -> DataFrame:
    """Add ``measures`` and ``failed_rule`` (null for documents that pass) to every document."""
    rules = rules or default_rules(text)
    measured = measure(docs, text)
    return measured.withColumn("failed_rule", first_failure(rules, ordered_rules(measured, rules, sample_rows)))
