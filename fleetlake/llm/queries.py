"""The corpus operators over whole tables of a folder, with production parameters.

Every function takes ``(spark, folder)`` and returns one row per document,
page, piece or search result. They derive compact columns (counts, digests,
ids) from the operators' results, to compare and store.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import alignment, jaccard, language, licenses, mixing, packing, personal_data, quality, repeats, sharding, topk, warc
from fleetlake.session import new_run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose sets of 3-word shingles are at least 90% alike."""
    found = jaccard.similar_documents(table(spark, folder, "documents"), shingle=3, percent=90)
    return found.select(F.col("key").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without strings of 200 bytes that also occur elsewhere."""
    found = repeats.without_repeats(table(spark, folder, "documents").select("doc_id", "text"), length=200)
    return found.select("doc_id", *[F.col(f"repeats.{c}") for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")])


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest inner products for every 50th vector, against all others."""
    vectors = table(spark, folder, "embeddings")
    return topk.top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of the pattern spans, and all spans."""
    found = personal_data.personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    base, spans = found["found"]["base"], found["found"]["spans"]
    joined = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    of_kind = lambda kind: F.size(F.filter(base, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(of_kind, personal_data.KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(spans).alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document by a network that learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.trained_on(docs.filter(~held_out))
    named = language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return named.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes."""
    mixed = mixing.mixed_sizes(table(spark, folder, "documents"))
    return mixed.select(F.col("key").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as web archives and read back."""
    path = new_run_dir(spark, "warc")
    run = warc.write_archives(table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path, run).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in each document, where the naming phrases stand, and how whole the best notice is."""
    found = licenses.scan_licenses(table(spark, folder, "documents").select("doc_id", "text"))
    starts, base = F.transform("places", lambda p: p["start"].cast("long")), F.transform("places", lambda p: p["label"])
    quoted = F.transform("notices", lambda n: n["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    best = F.coalesce(F.array_max(F.transform("notices", lambda n: n["containment"])), F.lit(0.0))
    return found.select("row.doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), joined(base).alias("base_labels"), joined(F.concat(base, quoted)).alias("labels"),
                        F.when(F.size("places") > 0, 1.0).otherwise(best).alias("score"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    judged = quality.judge(table(spark, folder, "documents").select("doc_id", "text"))
    m = judged["measures"]
    n, repeated = m["w"]["n_words"], m["w"]["n_repeat_words"]
    return judged.select("doc_id", n.alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
                         m["n_dup_lines"].alias("n_dup_lines"), repeated.alias("n_repeat_words"),
                         ((n < 50) | (100 * repeated > 50 * n)).alias("base_failed"), F.col("failed_rule").isNull().alias("kept"), "failed_rule")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 8 shards of equal row counts and the same mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    slim = table(spark, folder, "documents").select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
                                                    F.crc32(text.cast("binary")).alias("text_crc32"))
    dealt = sharding.interleaved(slim, shards=8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies match in each document, and how usual its matches are in the corpus."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = alignment.align_documents(table(spark, folder, "documents"), *paths)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    weighed = alignment.weigh_links(found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times"))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
