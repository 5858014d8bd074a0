"""Write web pages as WARC archives, and read archives back as whole payloads.

:func:`write_archives` stores one record per page. Pages with equal payloads are stored once: the page with the
largest id is a ``response``, and the others are ``revisit`` records that refer to it. Payloads travel as chunked
HTTP responses. A response longer than ``segment_bytes`` is cut into segments, as the format prescribes: the first
keeps the record's type, and ``continuation`` records carry on.

:func:`read_archives` parses any WARC files, compressed or not, and puts segments together again: they are grouped
by the id of the record that they continue, ordered by segment number and checked against the total length. Only
segments are shuffled, and a task holds one record's segments at a time. Then the chunked framing is taken off.

Spark's text writer stores the records. A record is one value, and the blank lines that end a record are the
writer's line separator. So archives can live wherever Spark writes, and a lost executor leaves no half-written one.

Defined results: a NULL page is an empty payload. Pages without id are always responses, as are pages that share an
id but not the payload; equal repeated rows are stored as often as they occur. White space and other characters that
would break a header line are percent-encoded in addresses. A record that lacks a segment, or whose length or digest
does not fit, is returned without payload and not ``intact``. Other columns are not stored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.llm.members import unlisted
from unfurl.llm.text import small_batches
from unfurl.session import materialize

LEAST_SHARED_BYTES = 1000
SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
ARCHIVE_BYTES = 64 << 20

END = b"\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

STORED = "archive int, record binary"
#: A record as read: ``payload`` is set for whole records, ``block`` for segments.
PARSED = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("uri", pa.string()),
        ("refers_to", pa.string()),
        ("digest", pa.string()),
        ("payload", pa.binary()),
        ("intact", pa.bool_()),
        ("origin", pa.string()),
        ("segment", pa.int32()),
        ("total", pa.int64()),
        ("block", pa.binary()),
    ]
)
WHOLE = PARSED.names[:7]


def _ddl(names: list[str]) -> str:
    kinds = {pa.string(): "string", pa.binary(): "binary", pa.bool_(): "boolean", pa.int32(): "int", pa.int64(): "bigint"}
    return ", ".join(f"{name} {kinds[PARSED.field(name).type]}" for name in names)


def _record(headers: dict[str, object], block: bytes = b"") -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def _base32(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def page_records(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, digest: str, date: str, segment_bytes: int) -> Iterator[bytes]:
    """A page's record, in several segments if it is long."""
    name = lambda page: f"urn:page:{'' if page is None else page}:{digest}"
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{name(page_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": _base32(bytes.fromhex(digest)),
    }
    if refers_to is not None:
        yield _record(headers | {"WARC-Refers-To": f"<{name(refers_to)}>", "WARC-Profile": PROFILE})
        return
    chunks = (payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES))
    block = HTTP_HEAD + b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks) + b"0\r\n\r\n"
    headers["Content-Type"] = "application/http;msgtype=response"
    if len(block) <= segment_bytes:
        yield _record(headers, block)
        return
    yield _record(headers | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, start in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        segment = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{name(page_id)}:{number}>",
            "WARC-Date": date,
            "WARC-Segment-Origin-ID": headers["WARC-Record-ID"],
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if start + segment_bytes >= len(block) else None,
        }
        yield _record(segment, block[start : start + segment_bytes])


def _copies(pages: DataFrame) -> DataFrame:
    """Pages whose payload a page with a larger id has too, and the largest such id."""
    html = F.coalesce("html", F.lit(""))
    facts = materialize(pages.select("page_id", "url", F.octet_length(html).alias("size"), F.sha1(html).alias("digest")), "page-digests")
    shared = facts.where(F.col("size") >= LEAST_SHARED_BYTES)
    last = shared.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    several = facts.groupBy("page_id").agg((F.min("digest") != F.max("digest")).alias("several")).where("several")
    return shared.join(last, "digest").where("page_id <> refers_to").join(several, "page_id", "left_anti")


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write ``page_id``, ``url`` and ``html`` below ``path`` as compressed archives of bounded size."""
    pages = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"))
    copies = materialize(_copies(pages), "revisits")
    whole = unlisted(pages, materialize(copies.select("page_id").distinct(), "revisit-ids"), "page_id")
    rows = whole.select("*", F.lit(None).cast("bigint").alias("refers_to"), F.lit(None).cast("string").alias("digest"))
    rows = rows.union(copies.select("page_id", "url", F.lit(None).cast("string"), "refers_to", "digest"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for batch in batches:
            archives, found = [], []
            for page_id, url, html, refers_to, digest in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                payload = (html or "").encode()
                for record in page_records(page_id, url, payload, refers_to, digest or hashlib.sha1(payload).hexdigest(), date, segment_bytes):
                    archives.append(written // archive_bytes)
                    found.append(record)
                    written += len(record)
            yield pa.RecordBatch.from_arrays([pa.array(archives, pa.int32()), pa.array(found, pa.binary())], names=["archive", "record"])

    stored = small_batches(rows).mapInArrow(records, STORED).select("archive", F.col("record").cast("string"))
    writer = stored.write.partitionBy("archive").option("lineSep", "\r\n\r\n").option("compression", "gzip")
    writer.text(path)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers (names in lower case) and the block of each record."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:80]!r}")
        headers: dict[str, str] = {}
        name = ""
        while line := stream.readline().rstrip(END):
            if line[:1] not in (b" ", b"\t"):
                name, _, line = line.partition(b":")
                name = name.decode().strip().lower()
            headers[name] = f"{headers.get(name, '')} {line.decode().strip()}".strip()
        yield headers, stream.read(int(headers["content-length"]))


def http_payload(block: bytes) -> bytes | None:
    """The body of an HTTP message without its transfer framing; None if the framing is damaged."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = {name.strip().lower(): value.strip().lower() for name, _, value in (line.partition(b":") for line in head.split(END)[1:])}
    if fields.get(b"transfer-encoding") != b"chunked":
        return body
    parts, at = [], 0
    while True:
        end = body.find(END, at)
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return None
        if end < 0 or end + 2 + size > len(body):
            return None
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def _payload(headers_digest: str | None, kind: str, block: bytes) -> tuple[bytes | None, bool]:
    if kind == "revisit":
        return None, True
    payload = http_payload(block) if block.startswith(b"HTTP/") else block
    intact = payload is not None and (not (headers_digest or "").startswith("sha1:") or headers_digest == _base32(hashlib.sha1(payload).digest()))
    return (payload if intact else None), intact


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            data = io.BytesIO(content.as_py())
            stream = io.BufferedReader(gzip.GzipFile(fileobj=data)) if data.getvalue()[:2] == b"\x1f\x8b" else data
            rows, size = [], 0
            for headers, block in parse_records(stream):
                record_id, kind, digest = headers["warc-record-id"].strip("<>"), headers["warc-type"], headers.get("warc-payload-digest")
                row = {"record_id": record_id, "record_type": kind, "uri": headers.get("warc-target-uri"), "refers_to": headers.get("warc-refers-to", "").strip("<>") or None, "digest": digest}
                if "warc-segment-number" in headers:
                    row |= {"origin": headers.get("warc-segment-origin-id", record_id).strip("<>"), "segment": int(headers["warc-segment-number"]), "block": block}
                    row["total"] = int(headers["warc-segment-total-length"]) if "warc-segment-total-length" in headers else None
                elif len(block) < int(headers["content-length"]):
                    row["intact"] = False
                else:
                    row["payload"], row["intact"] = _payload(digest, kind, block)
                rows.append(row)
                size += len(block)
                if size > 4 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema=PARSED)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=PARSED)


def join_segments(segments: list[dict]) -> Iterator[dict]:
    """The record that segments make up, in order of their numbers; twice if each is there twice."""
    first = [row for row in segments if row["segment"] == 1]
    blocks = {row["segment"]: row["block"] for row in segments}
    total = max((row["total"] for row in segments if row["total"] is not None), default=None)
    block = b"".join(blocks[number] for number in sorted(blocks))
    complete = sorted(blocks) == list(range(1, len(blocks) + 1)) and len(block) == total
    for row in first or segments[:1]:
        payload, intact = _payload(row["digest"], row["record_type"], block) if complete and first else (None, False)
        yield {name: row[name] for name in WHOLE} | {"payload": payload, "intact": intact}


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([PARSED.field(name) for name in WHOLE])
    waiting: list[dict] = []
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            if waiting and waiting[0]["origin"] != row["origin"]:
                yield pa.RecordBatch.from_pylist(list(join_segments(waiting)), schema=schema)
                waiting = []
            waiting.append(row)
    if waiting:
        yield pa.RecordBatch.from_pylist(list(join_segments(waiting)), schema=schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records below ``path``, with whole payloads.

    Columns: ``record_id``, ``record_type``, ``uri``, ``refers_to`` (record id), ``digest`` (as written), ``payload``
    and ``intact``. Revisits have no payload of their own.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    parsed = materialize(files.select("content").mapInArrow(_parse, _ddl(PARSED.names)), "warc-records")
    segments = small_batches(parsed.where("segment IS NOT NULL")).repartition("origin").sortWithinPartitions("origin", "segment")
    return parsed.where("segment IS NULL").select(WHOLE).union(segments.mapInArrow(_assemble, _ddl(WHOLE)))


def stored_pages(records: DataFrame) -> DataFrame:
    """Pages written by :func:`write_archives`, from their records.

    Columns: ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1, hexadecimal), ``record_type`` and ``refers_to``
    (page id). A revisit's payload is that of the record it refers to.
    """
    page = lambda name: F.expr(f"try_cast(split_part({name}, ':', 3) AS bigint)")
    facts = records.select("record_id", "record_type", "refers_to", F.octet_length("payload").cast("bigint").alias("size"), F.sha1("payload").alias("sha1"))
    facts = materialize(facts, "page-facts")
    responses = facts.where("record_type <> 'revisit'")
    targets = responses.groupBy(F.col("record_id").alias("refers_to")).agg(F.max("size").alias("size"), F.max("sha1").alias("sha1"))
    revisits = facts.where("record_type = 'revisit'").drop("size", "sha1").join(targets, "refers_to", "left")
    return responses.unionByName(revisits).select(
        page("record_id").alias("page_id"),
        F.col("size").alias("payload_bytes"),
        F.col("sha1").alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
