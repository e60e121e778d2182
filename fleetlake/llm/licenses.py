"""Find licence notices: fixed phrases, and text blocks that contain most of a known notice.

The second part is an exact set-similarity join of text blocks of all documents
with a table of notices. Blocks overlap and hold twice the words of the longest
notice, so a notice lies whole in one of them, however its lines are wrapped.
Tokens get one global order, rarest first by their count over the whole corpus.
A block that contains at least ``threshold`` of a notice's words must share one of the notice's first, rarest words (prefix
filter), have enough of them at all (length filter) and enough left after the
first shared one (positional filter); what remains is compared in full. If a
notice holds the words of its label, so must the block: most words of an MIT
notice stand in those of other licences, too. The notices are the small side: their words and the join table are bounded by the
notices given, not by the corpus. Everything is DataFrame expressions.

Null and empty texts have no words and no labels. Rows with equal keys keep
their own results. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import let

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything in ASCII but digits and lower-case letters separates words.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same words before lower-casing.
TOKEN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that name a licence, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Usual notices of public licences, by label.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "mit": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}


def license_words(text: Column) -> Column:
    """Lower-cased words of a text."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), GAP), lambda w: w != "")


def phrase_places(text: Column, phrases: Mapping[str, str] = PHRASES) -> Column:
    """Where phrases stand, as an array of (start, label), start counted in words."""
    split = {tuple(p.split()): label for p, label in phrases.items()}
    last = sorted({p[-1] for p in split})
    hint = text.rlike("(?i)" + "|".join(last))

    def places(w: Column) -> Column:
        def label(i: Column) -> Column:
            found = F.lit(None).cast("string")
            for phrase, name in split.items():
                here = F.get(w, i) == phrase[0]
                for k, word in enumerate(phrase[1:], 1):
                    here = here & (F.get(w, i + k) == word)
                found = F.when(here, name).otherwise(found)
            return F.struct(i.alias("start"), found.alias("label"))

        return F.filter(F.transform(w, lambda _, i: label(i)), lambda x: x["label"].isNotNull())

    none = F.array().cast("array<struct<start:int,label:string>>")
    return F.when(hint, let(license_words(text), places)).otherwise(none)


def _rows_of(docs: DataFrame, key: str, text: str) -> list[Column]:
    """What tells rows apart, repeated keys included."""
    return [F.col(key).alias("_key"), F.xxhash64(F.col(text)).alias("_hash")]


def notice_matches(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, threshold: float = 0.8,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """(_key, _hash, label, containment) for each block that contains at least ``threshold`` of a notice's words."""
    spark = docs.sparkSession
    given = spark.createDataFrame([(label, line) for label, lines in notices.items() for line in lines], "label string, line string")
    given = [(r["label"], r["w"]) for r in given.select("label", license_words(F.col("line")).alias("w")).collect() if r["w"]]
    longest = max(len(ws) for _, ws in given)
    given = [(label, list(dict.fromkeys(ws))) for label, ws in given]
    known = sorted({w for _, ws in given for w in ws})
    known_column = F.array(*[F.lit(w) for w in known])

    def blocks_of(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(w) - longest, F.lit(1)), F.lit(longest))
        return F.transform(starts, lambda i: F.array_intersect(F.slice(w, i, F.lit(2 * longest)), known_column))

    shared = docs.select(*_rows_of(docs, key, text), F.explode(let(license_words(F.col(text)), blocks_of)).alias("shared"))

    counts = {r[0]: r[1] for r in shared.select(F.explode("shared").alias("w")).groupBy("w").count().collect()}
    rank = {w: i for i, w in enumerate(sorted(known, key=lambda w: (counts.get(w, 0), w)))}
    table = []
    for n, (label, ws) in enumerate(given):
        order = sorted(rank[w] for w in ws)
        need = next(k for k in range(1, len(order) + 1) if k >= threshold * len(order))
        name = label.split("-")
        must = [rank[w] for w in name] if set(name) <= set(ws) else []
        table += [(n, label, order, must, need, place, r) for place, r in enumerate(order[:len(order) - need + 1])]
    notice = spark.createDataFrame(table, "notice int, label string, n_ranks array<int>, must array<int>, need int, n_place int, rank int")

    least = min(row[4] for row in table)
    ranks = F.create_map(*[F.lit(x) for w in known for x in (w, rank[w])])
    blocks = shared.filter(F.size("shared") >= least).select(
        "_key", "_hash", F.sort_array(F.transform("shared", lambda w: F.element_at(ranks, w))).alias("ranks"))
    prefix = blocks.select("_key", "_hash", "ranks", F.posexplode(F.slice("ranks", F.lit(1), F.size("ranks") - (least - 1))).alias("place", "rank"))
    close = prefix.join(F.broadcast(notice), "rank").filter(
        (F.size("ranks") >= F.col("need"))
        & (F.least(F.size("ranks") - F.col("place"), F.size("n_ranks") - F.col("n_place")) >= F.col("need")))
    both = F.array_intersect("ranks", "n_ranks")
    return close.filter((F.size(both) >= F.col("need")) & (F.array_min(both) == F.col("rank")) & (F.size(F.array_except("must", "ranks")) == 0)).select(
        "_key", "_hash", "label", (F.size(both) / F.size("n_ranks")).alias("containment"))


def scan_licenses(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, threshold: float = 0.8,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add n_words, places (start, label), notices (label, containment) to every document."""
    matches = notice_matches(docs, notices, threshold, key, text).groupBy("_key", "_hash", "label").agg(F.max("containment").alias("containment"))
    found = matches.groupBy(F.col("_key").alias("_k"), F.col("_hash").alias("_h")).agg(
        F.sort_array(F.collect_list(F.struct("label", "containment"))).alias("notices"))
    n_words = F.coalesce(F.regexp_count(F.col(text), F.lit(TOKEN)), F.lit(0)).cast("long")
    rows = docs.select(F.struct("*").alias("row"), *_rows_of(docs, key, text), n_words.alias("n_words"),
                       F.coalesce(phrase_places(F.col(text)), F.array()).alias("places"))
    joined = rows.join(found, rows["_key"].eqNullSafe(found["_k"]) & (rows["_hash"] == found["_h"]), "left")
    return joined.select("row", "n_words", "places", F.coalesce("notices", F.array()).alias("notices"))
