"""Writing and reading web archives, and joining their records into captures.

A capture is a transaction of several records: the request, the response (or a
revisit, when another response already holds the same payload) and metadata.
Records name the one they belong with in ``WARC-Concurrent-To``.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import math
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretree.llm.frames import col
from featuretree.session import materialize

BREAK = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 8 << 20


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32: every five hexadecimal digits make four of base 32."""
    digits = F.concat(*(F.lpad(F.conv(F.substring(F.sha1(data), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(number: Column, kind: str) -> Column:
    digits = F.md5(F.concat_ws("/", number.cast("string"), F.lit(kind)))
    cuts = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *(F.substring(digits, *c) for c in cuts)), F.lit(">"))


def _record(kind: str | Column, block: Column, headers: dict[str, Column | str | None]) -> Column:
    """A record without the two line breaks after it; headers that are null are left out."""
    lines = [F.concat(F.lit(f"{k}: "), v if isinstance(v, Column) else F.lit(v)) for k, v in headers.items()]
    kind = kind if isinstance(kind, Column) else F.lit(kind)
    return F.concat(F.concat_ws(BREAK, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), *lines,
                                F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))),
                    F.lit(BREAK * 2), block)


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   min_bytes: int = 0, file_bytes: int = 32 << 20) -> None:
    """Write a request, a response or revisit, and metadata for each row of ``pages`` to the new folder ``path``.

    The payload is the page in UTF-8, empty for null.  Of the rows with equal
    payloads of at least ``min_bytes`` the one with the largest id holds the
    payload, and the others revisit it; of rows that repeat this id too, one
    holds it.  Characters that no address may hold are dropped from addresses.
    Files are gzip-compressed and hold about ``file_bytes`` before that.
    """
    payload = F.coalesce(col(html).cast("string"), F.lit(""))
    # Stored, so that each page keeps its number when lost tasks run again.
    rows = materialize(pages.select(
        F.monotonically_increasing_id().alias("number"), col(page_id).alias("page_id"),
        F.coalesce(F.regexp_replace(col(url), r"[\x00-\x20\x7F]", ""), F.lit("about:blank")).alias("url"),
        payload.alias("payload"), base32_sha1(payload).alias("digest"),
        F.octet_length(payload).alias("size")), "archive-pages")
    total = rows.agg(F.sum(F.col("size") + 1500)).first()[0] or 0
    held = (rows.where(F.col("size") >= min_bytes).groupBy("digest", "size")
            .agg(F.max(F.struct("page_id", "number")).alias("top"), F.count("*").alias("n")).where("n > 1")
            .select("digest", "size", F.col("top.number").alias("holder")))
    rows = rows.join(materialize(held, "archive-payloads"), ["digest", "size"], "left")
    revisit = F.coalesce(F.col("holder") != F.col("number"), F.lit(False))
    number, kept = F.col("number"), F.when(revisit, "").otherwise(F.col("payload"))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    common = {"WARC-Date": now, "WARC-Target-URI": F.col("url")}
    request, beside = _record_id(number, "request"), {"WARC-Concurrent-To": _record_id(number, "request")}
    http = "application/http; msgtype="
    records = F.array(
        _record("request", F.concat(F.lit("GET "), "url", F.lit(" HTTP/1.1" + BREAK * 2)),
                {"WARC-Record-ID": request, **common, "Content-Type": http + "request"}),
        _record(F.when(revisit, "revisit").otherwise("response"), F.concat(
            F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
            F.col("size").cast("string"), F.lit(BREAK * 2), kept), {
                "WARC-Record-ID": _record_id(number, "response"), **common, **beside,
                "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
                "WARC-Profile": F.when(revisit, _PROFILE),
                "WARC-Refers-To": F.when(revisit, _record_id(F.col("holder"), "response")),
                "Content-Type": http + "response"}),
        _record("metadata", F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(BREAK)),
                {"WARC-Record-ID": _record_id(number, "metadata"), **common, **beside,
                 "Content-Type": "application/warc-fields"}))
    (rows.repartition(max(1, math.ceil(total / file_bytes)), "number").select(F.explode(records).alias("value"))
     .write.option("lineSep", BREAK * 2).option("compression", "gzip").text(path))


def _opened(data: bytes) -> BinaryIO:
    """The archive as a stream that is unpacked while it is read, from one or many gzip members."""
    stream = io.BytesIO(data)
    return gzip.GzipFile(fileobj=stream) if data[:2] == b"\x1f\x8b" else stream


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split(BREAK))
    return {k.strip().lower(): v.strip() for k, colon, v in pairs if colon}


def _records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record; lengths tell where a block ends, whatever it holds."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the breaks between records
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line)
        headers = _fields(b"".join(lines))
        size = int(headers.get("content-length", 0))
        block = stream.read(size)
        if not line or len(block) < size:
            raise ValueError(f"the archive ends within record {headers.get('warc-record-id')}")
        yield headers, block


RECORD = ("record_id string, type string, concurrent_to string, refers_to string, uri string, date string, "
          "fields map<string,string>, payload_bytes long, payload_digest string, payload binary")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the archives in ``path``, compressed or not.

    The payload is the block after its HTTP header, and the block itself for
    records that don't hold HTTP messages.  Its size and SHA-1 are worked out
    anew; a revisit's digest is that of the payload it stands for.  ``fields``
    holds the lines of metadata.  A cut-off archive raises an error.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in RECORD.split(", ")]
        types = [pa.string()] * 6 + [pa.map_(pa.string(), pa.string()), pa.int64(), pa.string(), pa.binary()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for h, payload in _records(_opened(content.as_py())):
                    kind = h.get("warc-type")
                    if h.get("content-type", "").startswith("application/http"):
                        payload = payload.partition(b"\r\n\r\n")[2]
                    fields = _fields(payload) if h.get("content-type") == "application/warc-fields" else {}
                    digest = (h.get("warc-payload-digest", "").rpartition(":")[2] if kind == "revisit"
                              else base64.b32encode(hashlib.sha1(payload).digest()).decode())
                    rows.append((*map(h.get, ("warc-record-id", "warc-type", "warc-concurrent-to", "warc-refers-to",
                                              "warc-target-uri", "warc-date")), list(fields.items()), len(payload), digest, payload))
                    held += len(payload) + 500
                    if held > _BATCH_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: the struct ``response`` (or revisit), and arrays ``requests`` and ``metadata``.

    Records belong together if they name the same record in concurrent_to or
    are that record.  The arrays are in the order of record ids, without
    payloads; a capture without such records has null there.
    """
    tied = records.withColumn("hub", F.coalesce("concurrent_to", "record_id"))
    whole = F.struct(*(c for c in records.columns if c != "payload"))

    def by_id(a: Column, b: Column) -> Column:  # structs that hold maps have no order of their own
        return F.when(a["record_id"] < b["record_id"], -1).when(a["record_id"] > b["record_id"], 1).otherwise(0)

    def beside(kind: str, name: str) -> DataFrame:
        return tied.where(F.col("type") == kind).groupBy("hub").agg(F.array_sort(F.collect_list(whole), by_id).alias(name))

    return (tied.where(F.col("type").isin("response", "revisit"))
            .select("hub", F.struct(*records.columns).alias("response"))
            .join(beside("request", "requests"), "hub", "left").join(beside("metadata", "metadata"), "hub", "left").drop("hub"))
