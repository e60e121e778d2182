"""Web archives and vector search against plain-Python versions, and the document pipeline."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from fleetlake.llm import topk, warc


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_archives_round_trip(spark, scratch_dir, compression):
    """Pages made up for this test: repeated, short, null, and one that looks like an archive itself."""
    page = "<html>" + "word " * 40 + "</html>"
    pages = [page, "short", page, "short", None, "", "WARC/1.1\r\nWARC-Type: response\r\n\r\nx\r\n\r\n" * 9, page + "\r\n\r\n", "é" * 60, "é" * 60]
    rows = [(10 * i + 1, None if i == 3 else f"http://h/{i} a\r\nX: y", p, "extra") for i, p in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, key string").repartition(3)
    path = f"{scratch_dir}/archives-{compression}"
    run = warc.write_archives(table, path, compression=compression)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")  # files are split between records
    try:
        got = {r.page_id: r for r in warc.read_archives(spark, path, run).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == len(pages)
    for i, p in enumerate(pages):
        r, data = got[10 * i + 1], (p or "").encode()
        first = pages.index(p)
        revisit = len(data) >= 100 and first < i
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 10 * first + 1) if revisit else ("response", None))
        assert r.payload is None if revisit else bytes(r.payload) == data


def test_pages_with_one_id_keep_their_payloads(spark, scratch_dir):
    """Pages made up for this test: an id stands for a copied page and for one of its own."""
    copied, own = "copied " * 30, "own " * 40
    table = spark.createDataFrame([(1, "u", copied), (2, "u", copied), (2, "u", own)], "page_id long, url string, html string")
    run = warc.write_archives(table, f"{scratch_dir}/one-id")
    got = sorted((r.page_id, r.record_type, r.payload and bytes(r.payload).decode()) for r in warc.read_archives(spark, f"{scratch_dir}/one-id", run).collect())
    assert got == [(1, "response", copied), (2, "response", own), (2, "revisit", None)]


def test_empty_archive(spark, scratch_dir):
    run = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch_dir}/none")
    assert warc.read_archives(spark, f"{scratch_dir}/none", run).count() == 0


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    v = rng.normal(0, 1, (300, 7)).astype(np.float32)
    v[40:70] = v[40]  # ties
    rows = [(int(i), x.tolist()) for i, x in enumerate(v)]
    odd = [(1000, None), (1001, [1.0] * 6 + [None]), (1002, [float("nan")] * 7), (1003, [float("inf")] * 7), (1004, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(4)
    whole = np.floor(256 * v.astype(float)).astype(int)
    want = []
    for q in range(0, 300, 10):
        score = whole @ whole[q]
        best = [j for j in np.lexsort((np.arange(300), -score)) if j != q][:5]
        want += [(q, k, int(j), int(score[j])) for k, j in enumerate(best, 1)]
    got = topk.top_k(table, table.filter("vec_id % 10 = 0")).collect()
    assert sorted(map(tuple, got)) == want
    assert topk.top_k(table.limit(0), table.limit(0)).count() == 0
