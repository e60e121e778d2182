"""Web archives (WARC 1.1) in which repeated payloads are stored once.

Headers are computed first and shuffled by payload digest, without the pages
themselves. Of equal payloads of at least ``min_bytes``, the page with the
smallest id is the original response; each other one becomes a revisit record
that names it and holds no payload. Then the archives are written, every
record with fresh headers.

Archives are Spark part files, each a valid WARC file, compressed as a whole
unless asked otherwise; uncompressed ones are larger but can be read in parts. All records
of a run carry its ``WARC-Warcinfo-ID`` as their first header, so a reader can
split large files between records, whatever the payloads contain.

A null page is an empty payload. Null urls leave their header out; white space
in urls is percent-encoded, so it can't break a header. Rows that repeat the
original's id and payload are responses too. Pages without an id are always
responses. An empty table gives archives that hold only the run's own record.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
ID = "urn:page:"


def _first_lines(run: str) -> str:
    return f"WARC/1.1{CRLF}WARC-Warcinfo-ID: <urn:uuid:{run}>{CRLF}"


def revisits(pages: DataFrame, key: str = "page_id", html: str = "html", min_bytes: int = 100) -> DataFrame:
    """(key, digest, refers_to) of every page whose payload a page with a smaller id has as well."""
    payload = F.coalesce(F.col(html), F.lit(""))
    headers = pages.filter((F.octet_length(payload) >= min_bytes) & F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.sha2(payload, 256).alias("digest"))
    originals = headers.groupBy("digest").agg(F.min("key").alias("refers_to"), F.max("key").alias("last")).filter("last > refers_to").drop("last")
    return headers.join(originals, "digest").filter("key > refers_to").select("key", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html", min_bytes: int = 100,
                   compression: str = "gzip") -> str:
    """Write a record per page into the new folder ``path``; returns the run's id, which ``read_archives`` takes."""
    run, date = str(uuid.uuid4()), datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    known = revisits(pages, key, html, min_bytes)
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("payload"))
    rows = rows.withColumn("sha256", F.sha2("payload", 256))
    rows = rows.join(known, (rows["id"] == known["key"]) & (rows["sha256"] == known["digest"]), "left")

    def header(name: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(CRLF))).otherwise("")

    urn = lambda c: F.concat(F.lit(f"<{ID}"), F.coalesce(c.cast("string"), F.lit("unknown")), F.lit(">"))
    again = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(CRLF * 2))
    body = F.when(again, "").otherwise(F.col("payload"))
    record = F.concat(
        F.lit(_first_lines(run)),
        header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        header("WARC-Record-ID", urn(F.col("id"))),
        header("WARC-Date", F.lit(date)),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\s\p{Cntrl}]", "%20")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("sha256"))),
        F.when(again, F.concat(header("WARC-Refers-To", urn(F.col("refers_to"))),
                               F.lit(f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{CRLF}"))).otherwise(""),
        F.lit(f"Content-Type: application/http;msgtype=response{CRLF}"),
        header("Content-Length", F.octet_length(http) + F.octet_length(body)),
        F.lit(CRLF), http, body, F.lit(CRLF + "\r"))  # the writer adds the last \n
    info = (f"{_first_lines(run)}WARC-Type: warcinfo{CRLF}WARC-Record-ID: <urn:uuid:{run}>{CRLF}WARC-Date: {date}{CRLF}"
            f"Content-Type: application/warc-fields{CRLF}Content-Length: 18{CRLF * 2}format: WARC/1.1{CRLF * 2}\r")
    about = pages.sparkSession.range(1).select(F.lit(info).alias("value"))
    rows.select(record.alias("value")).union(about).write.option("lineSep", "\n").option("compression", compression).text(path)
    return run


def read_archives(spark: SparkSession, path: str, run: str) -> DataFrame:
    """The page records of archives: page_id, url, record_type, refers_to, payload_bytes, payload_digest and payload.

    Revisits have a null payload; their size and digest are those of the payload they refer to. Sizes and
    digests of responses are computed from the bytes read.
    """
    lines = spark.read.option("lineSep", CRLF * 2 + _first_lines(run)).text(path)
    parts = lines.select(F.split("value", CRLF * 2, 3).alias("part"))

    def field(part: int, name: str) -> Column:
        found = F.regexp_extract(F.get("part", F.lit(part)), rf"(?:^|\n){name}: ([^\r\n]*)", 1)
        return F.when(found != "", found)

    size = field(1, "Content-Length").cast("long")
    heads = parts.select(
        F.regexp_extract(F.coalesce(field(0, "WARC-Record-ID"), F.lit("")), f"{ID}([^>]*)", 1).try_cast("long").alias("page_id"),
        field(0, "WARC-Target-URI").alias("url"),
        field(0, "WARC-Type").alias("record_type"),
        F.regexp_extract(F.coalesce(field(0, "WARC-Refers-To"), F.lit("")), f"{ID}([^>]*)", 1).try_cast("long").alias("refers_to"),
        size.alias("said_bytes"),
        F.substring(field(0, "WARC-Payload-Digest"), 8, 64).alias("said_digest"),
        F.substring(F.get("part", F.lit(2)).cast("binary"), F.lit(1), size.cast("int")).alias("payload"),
    ).filter("record_type != 'warcinfo'")
    full = F.col("record_type") == "response"
    return heads.select(
        "page_id", "url", "record_type", "refers_to",
        F.when(full, F.octet_length("payload").cast("long")).otherwise(F.col("said_bytes")).alias("payload_bytes"),
        F.when(full, F.sha2("payload", 256)).otherwise(F.col("said_digest")).alias("payload_digest"),
        F.when(full, F.col("payload")).alias("payload"))
