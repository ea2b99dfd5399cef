"""Write pages to WARC files and read them back.

Bodies use chunked transfer framing. A record whose block is longer than a segment is
split into continuation records, which may lie in other files. Reading groups them by
the identifier of their first record, orders them by segment number, checks the total
length and decodes the framing. Every record is compressed on its own, so that a reader
can start at any record's offset. A page whose payload another one has already gets a
revisit record, which names that page and has no payload of its own.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads shorter than this are stored each time.
LEAST_REVISIT_BYTES = 100
SEGMENT_BYTES = 1 << 16
CHUNK_BYTES = 1 << 12
#: What a revisit record says about itself: its payload is the same as that of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 2_000
FIELDS = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary, complete boolean"
SEGMENT_FIELDS = "record_id string, origin string, number int, total long, headers string, block binary"


def write_archives(pages: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES, captured: dt.datetime | None = None) -> None:
    """Write one record for each row of `pages` (page_id, url, html) to gzipped WARC files in a new folder.

    The payload is the html in UTF-8; a null is empty. Of rows with equal payloads of LEAST_REVISIT_BYTES or
    more, that with the smallest page_id is a response and the others revisit it. Rows without a page_id are
    responses that nothing refers to. Other columns are ignored. Every record is dated `captured`, by default now.
    """
    date = (captured or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha2(html.cast("binary"), 256).alias("digest"))
    firsts = (
        rows.where((F.octet_length("html") >= LEAST_REVISIT_BYTES) & F.col("page_id").isNotNull())
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
        .where("first_id < last_id")
        .select("digest", "first_id")
    )
    records = rows.join(firsts, "digest", "left").select("page_id", "url", "html", "digest", F.expr("IF(first_id < page_id, first_id, NULL)").alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                found = [_compressed(r) for page in batch.slice(start, 200).to_pylist() for r in _records(page, segment_bytes, date)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["record"])

    records.mapInArrow(run, "record binary").select(F.col("record").cast("string")).write.option("lineSep", "\0").option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).text(folder)


def _compressed(record: bytes) -> bytes:
    """A record as a gzip member without its last byte, which the text writer adds as the end of a line.

    That byte is the highest of the record's length, so it is zero below 16 MB. Above, the writer's zero is padding.
    """
    member = gzip.compress(record, 6, mtime=0)
    return member[:-1] if member.endswith(b"\0") else member


def _head(first: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items() if v is not None), "", ""]).encode()


def _records(page: dict, segment_bytes: int, date: str) -> Iterator[bytes]:
    """The record of a page, and its continuations."""
    payload, kind = page["html"].encode(), "response" if page["refers_to"] is None else "revisit"
    framing = {"Transfer-Encoding": "chunked"} if kind == "response" else {"Content-Length": len(payload)}
    block = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", **framing})
    if kind == "response":
        block += b"".join(b"%x\r\n%s\r\n" % (len(c), c) for i in range(0, len(payload), CHUNK_BYTES) for c in [payload[i : i + CHUNK_BYTES]]) + b"0\r\n\r\n"
    url = "".join((page["url"] or "").split())
    name = f"<urn:page:{'' if page['page_id'] is None else page['page_id']}:{page['digest']}>"
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": name, "WARC-Date": date, "Content-Type": "application/http; msgtype=response", "WARC-Target-URI": url or None, "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": None if kind == "response" else SAME_PAYLOAD,
        "WARC-Refers-To": None if kind == "response" else f"<urn:page:{page['refers_to']}:{page['digest']}>",
    }
    parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    for number, part in enumerate(parts, 1):
        if number > 1:
            fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"{name[:-1]}:{number}>", "WARC-Date": date, "WARC-Segment-Origin-ID": name}
        if len(parts) > 1:
            fields["WARC-Segment-Number"] = number
            fields["WARC-Segment-Total-Length"] = len(block) if number == len(parts) else None
        yield _head("WARC/1.1", fields | {"Content-Length": len(part)}) + part + b"\r\n\r\n"


def read_archives(spark: SparkSession, folder: str, keep_payload: bool = True) -> DataFrame:
    """One row for each page in the WARC files of a folder, gzipped or not.

    Returns page_id, record_type (response or revisit), refers_to (the page_id that a revisit names),
    payload_bytes, payload_digest (SHA-256 in hexadecimal; both of the full payload, for revisits as their
    headers state them), payload (null for revisits, and unless `keep_payload`) and complete. A record with a
    missing segment, a wrong total length, broken framing or another digest than it states is returned with
    complete = false and no payload. Records that are repeated whole are returned as often. A file is read
    whole by one task, so files should be of a moderate size.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in _contents(batches):
            yield from _batches((_page(h, b, keep_payload) for h, b in _parsed(content) if "warc-segment-number" not in h), _WHOLE)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in _contents(batches):
            yield from _batches((_segment(h, b) for h, b in _parsed(content) if "warc-segment-number" in h), _SEGMENT)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                record = batch.slice(row, 1).to_pylist()[0]
                yield from _batches(iter([_reassembled(record, keep_payload)] * record["copies"]), _WHOLE)

    first = F.expr("number = 1")
    groups = (
        files.mapInArrow(segments, SEGMENT_FIELDS)
        .groupBy("origin", "number", "total", "headers", "block")
        .agg(F.count("*").alias("copies"))
        .groupBy("origin")
        .agg(
            F.sort_array(F.collect_list(F.struct("number", "block"))).alias("parts"), F.max("total").alias("total"),
            F.max(F.when(first, F.col("headers"))).alias("headers"), F.coalesce(F.max(F.when(first, F.col("copies"))), F.lit(1)).alias("copies"),
        )
    )
    return files.mapInArrow(whole, FIELDS).union(groups.mapInArrow(joined, FIELDS))


_WHOLE = pa.schema([
    ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("payload", pa.binary()), ("complete", pa.bool_()),
])
_SEGMENT = pa.schema([
    ("record_id", pa.string()), ("origin", pa.string()), ("number", pa.int32()), ("total", pa.int64()), ("headers", pa.string()), ("block", pa.binary()),
])


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    for batch in batches:
        for value in batch.column(0):
            content = value.as_py()
            # A file object reads on from one record to the next; gzip.decompress would copy the rest of the file for each.
            yield gzip.GzipFile(fileobj=io.BytesIO(content)).read() if content[:2] == b"\x1f\x8b" else content


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + len(row.get("payload") or row.get("block") or b"")
        if size > 1 << 22:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def _fields(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])}


def _parsed(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a file; a cut-off last record has a shorter block than it states."""
    at = 0
    while (end := content.find(b"\r\n\r\n", at)) >= 0:
        headers = _fields(content[at:end])
        length = int(headers.get("content-length", 0))
        yield headers, content[end + 4 : end + 4 + length]
        at = end + 4 + length + 4


def _segment(headers: dict[str, str], block: bytes) -> dict:
    total = headers.get("warc-segment-total-length")
    return {
        "record_id": headers["warc-record-id"], "origin": headers.get("warc-segment-origin-id", headers["warc-record-id"]),
        "number": int(headers["warc-segment-number"]), "total": total and int(total), "block": block,
        "headers": "\r\n".join(["", *(f"{k}: {v}" for k, v in headers.items())]),
    }


def _reassembled(record: dict, keep_payload: bool) -> dict:
    """The page of an origin's segments: numbers must run from 1 without a gap, and lengths add up to the total."""
    headers, block = _fields((record["headers"] or "").encode()), b"".join(p["block"] for p in record["parts"])
    right = [p["number"] for p in record["parts"]] == [*range(1, len(record["parts"]) + 1)] and len(block) == record["total"]
    return _page({"warc-record-id": record["origin"]} | headers | {"content-length": str(len(block))}, block if right else b"", keep_payload)


def _page_id(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").partition(":")[0]
    return int(number) if number.lstrip("-").isdigit() else None


def _page(headers: dict[str, str], block: bytes, keep_payload: bool) -> dict:
    kind, stated = headers.get("warc-type", "response"), headers.get("warc-payload-digest", "").removeprefix("sha256:")
    head, _, body = block.partition(b"\r\n\r\n")
    http = _fields(head)
    payload = _unchunked(body) if "chunked" in http.get("transfer-encoding", "") else body
    complete = len(block) == int(headers.get("content-length", -1)) and payload is not None
    row = {"page_id": _page_id(headers.get("warc-record-id")), "record_type": kind, "refers_to": _page_id(headers.get("warc-refers-to"))}
    if kind == "revisit":
        return row | {"payload_bytes": int(http.get("content-length", 0)), "payload_digest": stated, "payload": None, "complete": complete}
    digest = hashlib.sha256(payload or b"").hexdigest()
    complete = complete and stated in ("", digest)
    if not complete:
        return row | {"payload_bytes": None, "payload_digest": stated, "payload": None, "complete": False}
    return row | {"payload_bytes": len(payload), "payload_digest": digest, "payload": payload if keep_payload else None, "complete": True}


def _unchunked(body: bytes) -> bytes | None:
    """The payload inside chunked transfer framing; None if the framing is broken or unfinished."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return None
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2
    return None
