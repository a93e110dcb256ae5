"""Writing pages as WARC archives without repeated payloads, and reading archives back.

Headers are shuffled by payload digest.  Of the pages that share a payload, the newest one
keeps it as a ``response`` record; the others become ``revisit`` records that refer to it
and hold its HTTP headers only.  Spark's text sink writes the files: a record's closing
blank lines are the sink's line separator.  Files are compressed as a whole.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from hashlib import sha1

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SMALLEST_REVISIT = 1000  # bytes; a shorter payload is cheaper to repeat than to refer to
RECORDS_PER_FILE = 5000
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CRLF = "\r\n"


def write_archives(pages: DataFrame, folder: str, captured: str = "1970-01-01T00:00:00Z", smallest: int = SMALLEST_REVISIT) -> None:
    """Write ``page_id``, ``url`` and ``html`` as records into the new folder ``folder``.

    ``captured`` is the WARC-Date of all records.  A null html is an empty payload; a null
    url leaves its header out, and line breaks in a url are dropped.  Page ids should be
    unique: equal ones share a record id.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", F.translate("url", CRLF, "").alias("url"), html.alias("html"),
                        F.octet_length(html).alias("n"), F.sha1(html.cast("binary")).alias("digest"))
    originals = (rows.where(F.col("n") >= smallest).groupBy("digest")
                 .agg(F.max("page_id").alias("original"), F.count("*").alias("pages")).where("pages > 1").drop("pages"))
    rows = rows.join(originals, "digest", "left")
    revisit = F.coalesce(F.col("original") != F.col("page_id"), F.lit(False))

    def line(name: str, *value) -> F.Column:
        """A header line, or null if its value is."""
        return F.concat(F.lit(name + ": "), *value, F.lit(CRLF))

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"),
                    line("Content-Length", F.col("n").cast("string")), F.lit(CRLF))
    body = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    record = F.concat_ws(
        "", F.lit("WARC/1.1" + CRLF), line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        line("WARC-Date", F.lit(captured)), line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.lit("sha1:"), F.col("digest")),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(IDENTICAL)),
                                 line("WARC-Refers-To", F.lit("<urn:page:"), F.col("original").cast("string"), F.lit(">")))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(body).cast("string")), F.lit(CRLF), body)
    (rows.select(record.alias("value")).write.option("lineSep", CRLF * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def headers(lines: Iterator[bytes]) -> dict[str, str]:
    """Header fields up to the next empty line."""
    found = {}
    for raw in lines:
        if raw == b"\r\n":
            break
        name, _, value = raw.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def records(archive: io.BufferedIOBase) -> Iterator[tuple]:
    """Each record as page_id, url, type, refers_to, digest, payload size, and payload (None for a revisit)."""
    number = lambda uri: int(n) if (n := uri.rpartition(":")[2].rstrip(">")) else None
    while version := archive.readline():
        if version == b"\r\n":
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        head = headers(archive)
        block = io.BytesIO(archive.read(int(head["content-length"])))
        block.readline()  # the HTTP status
        size, payload = int(headers(block)["content-length"]), block.read()
        digest, kind = head["warc-payload-digest"].removeprefix("sha1:"), head["warc-type"]
        if kind == "response" and (len(payload), sha1(payload).hexdigest()) != (size, digest):
            raise ValueError(f"damaged payload in {head['warc-record-id']}")
        yield (number(head["warc-record-id"]), head.get("warc-target-uri"), kind, number(head.get("warc-refers-to", "")),
               digest, size, payload.decode() if kind == "response" else None)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records below ``folder``: page_id, url, record_type, refers_to, payload_digest, payload_bytes, html.

    Every payload is checked against its length and digest; a damaged one is an error.
    """

    def parse(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "html"]
        for batch in files:
            for content in batch["content"]:
                rows = pd.DataFrame(records(gzip.open(io.BytesIO(content))), columns=names)
                yield rows.astype({"page_id": "Int64", "refers_to": "Int64"})

    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
            .mapInPandas(parse, "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, html string"))
