"""Web archives: write pages as WARC records and put segmented records together again.

Payloads travel in HTTP chunks. A record longer than a segment is written as a
first segment and continuation records, which may lie anywhere in the archives;
reading groups them by their origin, orders them by segment number, checks the
declared total length and undoes the chunks. A payload that several pages share
is stored once; the other pages are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from humus.llm.storage import write_and_read

SEGMENT_BYTES = 16_384
CHUNK_BYTES = 4_096
RECORDS_PER_FILE = 4_000  # bounds an archive file, which one task reads whole
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_END = b"\r\n\r\n"
_VERSIONS = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_URL_SIGNS = "!#$%&'()*+,/:;=?@[]~"  # signs that an address keeps; others are percent-encoded


def encode_chunks(payload: bytes) -> bytes:
    """Chunked transfer framing of a payload."""
    parts = [payload[i: i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(x), x) for x in parts) + b"0\r\n\r\n"


def decode_chunks(framed: bytes) -> bytes:
    """The payload of chunked transfer framing; extensions and trailers are skipped."""
    out, at = [], 0
    while True:
        end = framed.index(b"\r\n", at)
        size = int(framed[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(framed[end + 2: end + 2 + size])
        if len(out[-1]) != size or framed[end + 2 + size: end + 4 + size] != b"\r\n":
            raise ValueError("a chunk is cut short")
        at = end + 4 + size


def _record(kind: str, name: str, block: bytes, **more) -> bytes:
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{name}>", **more, "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block


def page_records(name: str, payload: bytes, original: str | None, url: str | None, date: str) -> Iterator[bytes]:
    """The records of one page, without the empty lines that end each; `original` names the page that has its payload.

    A page without an address is its own target, by its name.
    """
    capture = {"WARC-Date": date, "WARC-Target-URI": quote(url, _URL_SIGNS) if url else f"urn:page:{name}"}
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if original is not None:
        yield _record("revisit", name, b"", **capture, **{
            "WARC-Refers-To": f"<urn:page:{original}>", "WARC-Payload-Digest": digest,
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"})
        return
    block = _HTTP + encode_chunks(payload)
    parts = [block[i: i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    first = capture | {"WARC-Payload-Digest": digest, "Content-Type": "application/http; msgtype=response"}
    if len(parts) == 1:
        yield _record("response", name, block, **first)
        return
    yield _record("response", name, parts[0], **first, **{"WARC-Segment-Number": 1})
    for i, part in enumerate(parts[1:], 2):
        last = {"WARC-Segment-Total-Length": len(block)} if i == len(parts) else {}
        yield _record("continuation", f"{name}:{i}", part, **capture, **{
            "WARC-Segment-Origin-ID": f"<urn:page:{name}>", "WARC-Segment-Number": i, **last})


def _record_writer(date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [record for page in zip(*(c.to_pylist() for c in batch.columns)) for record in page_records(*page, date)]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    return write


def _record_names(rows: DataFrame) -> DataFrame:
    """(row, name, original) for `rows` (row, page_id, digest): a name of its own for each, and that of its payload's holder.

    A page_id that one row has is its name. Rows that share one, or have none, add their row number.
    """
    known = rows.where("page_id IS NOT NULL")
    repeated = known.groupBy("page_id").count().where("count > 1")
    name = F.concat_ws(".", "page_id", F.when(F.col("count").isNotNull(), F.col("row")))
    named = known.join(repeated, "page_id", "left").select("row", "page_id", "digest", name.alias("name")).union(
        rows.where("page_id IS NULL").select("row", "page_id", "digest", F.concat(F.lit("none."), "row")))
    holders = named.groupBy("digest").agg(
        F.max(F.struct("page_id", "row", "name")).alias("holder"), F.count("*").alias("n")).where("n > 1")
    return named.join(holders, "digest", "left").select(
        "row", "name", F.expr("CASE WHEN holder.row <> row THEN holder.name END").alias("original"))


def write_archives(pages: DataFrame, path: str, captured: dt.datetime | None = None) -> None:
    """Write every row of `pages` (page_id, url, html) as gzip-compressed archives; page_id names the records.

    Of equal payloads, null and empty ones included, the page with the largest
    page_id holds the response. Rows may repeat a page_id or have none, and the
    url may be null. All records bear the time `captured`, by default now.
    """
    date = (captured or dt.datetime.now(dt.UTC)).astimezone(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = write_and_read(pages.select(
        F.monotonically_increasing_id().alias("row"), F.col("page_id").cast("long").alias("page_id"),
        F.sha2(html, 256).alias("digest"), html.alias("html"), "url"), "archive-pages")  # stored, so that row numbers stay
    named = rows.select("row", "html", "url").join(_record_names(rows.select("row", "page_id", "digest")), "row").select(
        "name", "html", "original", "url")
    (named.mapInArrow(_record_writer(date), "record binary").select(F.col("record").cast("string").alias("value"))
     .write.option("lineSep", _END.decode()).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an archive, read one after another by the declared lengths."""
    count = 0
    while version := archive.readline():
        count += 1
        if version not in _VERSIONS:
            raise ValueError(f"record {count} has no version line")
        fields = {}
        while (line := archive.readline()) != b"\r\n":
            if not line:
                raise ValueError(f"record {count} is cut short")
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        size = int(fields["Content-Length"])
        block = archive.read(size)
        if len(block) != size or archive.read(len(_END)) != _END:
            raise ValueError(f"record {count} is cut short")
        yield fields, block


_SEGMENT = "origin string, segment int, total long, type string, refers_to string, digest string, target string, block binary"


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("origin", pa.string()), ("segment", pa.int32()), ("total", pa.int64()), ("type", pa.string()),
                        ("refers_to", pa.string()), ("digest", pa.string()), ("target", pa.string()), ("block", pa.binary())])

    def segments(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    for batch in batches:
        for content in batch.column(0):
            data = io.BytesIO(content.as_py())
            packed = data.getbuffer()[:2] == b"\x1f\x8b"
            rows = []
            for fields, block in parse_records(gzip.open(data) if packed else data):
                total = fields.get("WARC-Segment-Total-Length")
                rows.append((
                    fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]),
                    int(fields.get("WARC-Segment-Number", 0)), total and int(total),
                    fields["WARC-Type"], fields.get("WARC-Refers-To"),
                    fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None, fields.get("WARC-Target-URI"), block))
                if len(rows) == 500:
                    yield segments(rows)
                    rows = []
            if rows:
                yield segments(rows)


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for block, total, n, last in zip(*(batch.column(x).to_pylist() for x in ("block", "total", "n", "last"))):
            whole = b"".join(block)
            if last and (n != last or total != len(whole)):
                raise ValueError("a segmented record is incomplete")
            head, _, body = whole.partition(_END)
            out.append((decode_chunks(body) if b"transfer-encoding: chunked" in head.lower() else body) if whole else None)
        names = ["record_id", "record_type", "refers_to", "payload_digest", "target_uri"]
        yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in names), pa.array(out, pa.binary())], [*names, "payload"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, record_type, refers_to, payload_digest, target_uri, payload) of every response and revisit record.

    Revisits have no payload of their own. A missing segment or a wrong length fails the job.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    segments = files.mapInArrow(_read_batches, _SEGMENT)
    ordered = F.array_sort(F.collect_list(F.struct("segment", "block")))
    whole = segments.groupBy("origin").agg(
        ordered.alias("parts"), F.max("total").alias("total"), F.count("*").alias("n"), F.max("segment").alias("last"),
        F.max(F.when(F.col("type") != "continuation", F.col("type"))).alias("record_type"),
        F.max("refers_to").alias("refers_to"), F.max("digest").alias("payload_digest"),
        F.max("target").alias("target_uri"))
    return whole.select(
        F.col("origin").alias("record_id"), "record_type", "refers_to", "payload_digest", "target_uri",
        F.col("parts.block").alias("block"), "total", "n", "last").mapInArrow(
        _payloads,
        "record_id string, record_type string, refers_to string, payload_digest string, target_uri string, payload binary")


def page_number(record_id: str) -> F.Column:
    """The page_id inside a record id column; null for pages without one."""
    return F.regexp_extract(record_id, r"<urn:page:(-?\d+)[.>]", 1).try_cast("long")
