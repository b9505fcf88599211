"""Web archives (WARC 1.1): writing pages, reading records, assembling captures.

A capture is spread over several records: the response, the request that led to
it and metadata about it. They name the response in ``WARC-Concurrent-To``;
joining on it gives one nested row per capture.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.output import stored
from .url_trust import url_host, url_path

MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 6_000
CRLF = "\r\n"
RECORD = ("record_id string, warc_type string, target_uri string, concurrent_to string, refers_to string, "
          "payload_digest string, http_length long, payload binary")


def _record(kind: Column | str, record_id: Column, block: Column, **headers: Column) -> Column:
    """A record's text without the two line ends that close it. Headers with null values are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    named = {"WARC-Type": kind, "WARC-Record-ID": F.concat(F.lit("<"), record_id, F.lit(">")),
             **{k.replace("_", "-"): v for k, v in headers.items()}, "Content-Length": F.octet_length(block).cast("string")}
    lines = F.concat_ws(CRLF, F.lit("WARC/1.1"), *(F.concat(F.lit(f"{k}: "), v) for k, v in named.items()))
    return F.concat(lines, F.lit(CRLF * 2), block)


def page_records(pages: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Column ``value`` with a response (or revisit), a request and a metadata
    record for every row of ``pages`` (``page_id, url, html``; others ignored).

    Of pages with one payload of at least ``min_revisit_bytes``, those with the
    smallest ``page_id`` are responses, and the others revisit it. A null
    payload is empty. Line ends in addresses are dropped.
    """
    html = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", F.regexp_replace("url", r"[\r\n]+", "").alias("url"), html.alias("html"),
                          F.sha2(html, 256).alias("digest"))
    repeated = stored(hashed.filter(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
                      .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
                      .select("digest", "first"), "repeated-payloads")

    def urn(page_id: Column, kind: str) -> Column:
        h = F.md5(F.concat_ws("|", F.lit(kind), page_id.cast("string"), "digest"))
        return F.concat_ws("-", F.concat(F.lit("urn:uuid:"), F.substring(h, 1, 8)), F.substring(h, 9, 4),
                           F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12))

    page, first = F.col("page_id"), F.col("first")
    revisit = first.isNotNull() & ~page.eqNullSafe(first)
    capture, quoted = urn(page, "capture"), F.concat(F.lit("<"), urn(page, "capture"), F.lit(">"))
    uri = F.when(F.col("url") != "", F.col("url"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.octet_length("html").cast("string"), F.lit(CRLF * 2), F.when(revisit, "").otherwise(F.col("html")))
    response = _record(
        F.when(revisit, "revisit").otherwise("response"), capture, http, WARC_Target_URI=uri,
        WARC_Payload_Digest=F.concat(F.lit("sha256:"), "digest"),
        WARC_Profile=F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        WARC_Refers_To=F.when(revisit, F.concat(F.lit("<"), urn(first, "capture"), F.lit(">"))),
        Content_Type=F.lit("application/http; msgtype=response"))
    request = _record("request", urn(page, "request"), F.concat(
                          F.lit("GET "), F.when(url_path("url") == "", "/").otherwise(url_path("url")),
                          F.lit(f" HTTP/1.1{CRLF}Host: "), url_host("url"), F.lit(CRLF * 2)),
                      WARC_Target_URI=uri, WARC_Concurrent_To=quoted, Content_Type=F.lit("application/http; msgtype=request"))
    metadata = _record("metadata", urn(page, "metadata"), F.concat(F.lit("pageId: "), F.coalesce(page.cast("string"), F.lit("")), F.lit(CRLF)),
                       WARC_Target_URI=uri, WARC_Concurrent_To=quoted, Content_Type=F.lit("application/warc-fields"))
    return hashed.join(repeated, "digest", "left").select(F.explode(F.array(response, request, metadata)).alias("value"))


def write_archives(records: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write records as gzip-compressed archives to the new folder ``path``."""
    records.write.option("compression", "gzip").option("lineSep", CRLF * 2) \
        .option("maxRecordsPerFile", records_per_file).text(path)


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of one archive, plain or compressed as a whole or record by record."""
    source = io.BytesIO(content)
    lines = io.BufferedReader(gzip.GzipFile(fileobj=source)) if content[:2] == b"\x1f\x8b" else source
    while line := lines.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a record: {line[:80]!r}")
        headers = {}
        while (line := lines.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        payload, http_length = lines.read(int(headers["content-length"])), None
        if headers.get("content-type", "").startswith("application/http"):
            head, _, payload = payload.partition(b"\r\n\r\n")
            sizes = [v for k, _, v in (h.partition(b":") for h in head.split(b"\r\n")) if k.lower() == b"content-length"]
            http_length = int(sizes[0]) if sizes else None
        yield {"record_id": headers.get("warc-record-id", "").strip("<>"), "warc_type": headers.get("warc-type"),
               "target_uri": headers.get("warc-target-uri"), "payload_digest": headers.get("warc-payload-digest"),
               **{k: headers[f"warc-{k.replace('_', '-')}"].strip("<>") if f"warc-{k.replace('_', '-')}" in headers else None
                  for k in ("concurrent_to", "refers_to")}, "http_length": http_length, "payload": payload}


def read_archives(spark: SparkSession, path: str, batch_bytes: int = 8_000_000) -> DataFrame:
    """All records of the archives in a folder, with the payload free of HTTP headers."""
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in RECORD.split(", "))])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record in parse_archive(content.as_py()):
                    rows.append(record)
                    size += len(record["payload"])
                    if size >= batch_bytes:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit: all its columns as ``response``, and the
    ``requests`` and ``metadata`` records concurrent to it as arrays, which are
    empty if there are none. Equal records count once.

    ``records`` is read several times and should be a stored table.
    """
    captures = records.filter(F.col("warc_type").isin("response", "revisit", "resource")).select(F.struct("*").alias("response"))
    for name, kind in (("requests", "request"), ("metadata", "metadata")):
        others = records.filter((F.col("warc_type") == kind) & F.col("concurrent_to").isNotNull()) \
            .groupBy(F.col("concurrent_to").alias("_to")).agg(F.collect_set(F.struct("record_id", "target_uri", "payload")).alias(name))
        captures = captures.join(others, F.col("response.record_id") == F.col("_to"), "left").drop("_to") \
            .withColumn(name, F.coalesce(name, F.array().cast(others.schema[name].dataType)))
    return captures
