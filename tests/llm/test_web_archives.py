"""Archives written and read back, against plain code over made-up pages."""

import gzip
import hashlib
import io
import random
from collections import Counter

import pytest

from unfurl.llm import web_archives
from unfurl.session import work_dir

SCHEMA = "page_id bigint, url string, html string, archive int"


def expected(rows):
    """One tuple per page: id, size, digest, type and the page that it refers to."""
    ids = {}
    for i, _, html, _ in rows:
        ids.setdefault(i, set()).add(html or "")
    found = Counter()
    for i, _, html, _ in rows:
        data = (html or "").encode()
        last = max((j for j, _, other, _ in rows if j is not None and (other or "") == (html or "")), default=None)
        copy = i is not None and len(data) >= 1000 and last != i and len(ids[i]) == 1
        found[i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if copy else "response", last if copy else None] += 1
    return found


@pytest.mark.parametrize("segment_bytes", [300, 5000, 1 << 20])
def test_pages_come_back_from_their_archives(spark, frame, segment_bytes):
    draw = random.Random(2)
    words = ["<p>", "é", "漢字", "\r\n\r\n", "0\r\n", "WARC/1.1\r\n", "end"]
    html = lambda n: "".join(draw.choices(words, k=n))
    shared, short = html(900), "same" * 20
    rows = [(i, f"http://a.example/{i}", draw.choice([shared, shared, short, html(700), html(5)]), i) for i in range(60)]
    rows += [(70, None, None, 1), (71, "http://x/\r\nWARC-Type: y", "", 1), (None, "http://n", shared, 1), (None, "http://n", shared, 1)]
    rows += [(80, "u", shared, 1)] * 2 + [(81, "u", shared, 1), (81, "u", html(900), 1)] + [(82, "u", "long " * 60_000, 1)] * 2
    path = work_dir(spark, "test-archives")
    web_archives.write_archives(frame(rows, SCHEMA), path, segment_bytes, archive_bytes=200_000)
    records = web_archives.read_archives(spark, path)
    assert Counter(map(tuple, web_archives.stored_pages(records).collect())) == expected(rows)
    whole = Counter(bytes(r.payload).decode() for r in records.where("record_type = 'response'").collect())
    assert set(whole) == {html or "" for _, _, html, _ in rows}


def test_no_pages_give_no_records(spark, frame):
    path = work_dir(spark, "test-archives")
    web_archives.write_archives(frame([(1, "u", "x", 1)], SCHEMA).limit(0), path)
    assert web_archives.stored_pages(web_archives.read_archives(spark, path)).count() == 0


def segments(size=100):
    payload = b"made-up page " * 50
    records = web_archives.page_records(7, "http://a", payload, None, hashlib.sha1(payload).hexdigest(), "2024-01-01T00:00:00Z", size)
    rows = []
    for record in records:
        (headers, block), = web_archives.parse_records(io.BytesIO(record + b"\r\n\r\n"))
        total = headers.get("warc-segment-total-length")
        rows.append({"record_id": headers["warc-record-id"], "record_type": headers["warc-type"], "uri": None, "refers_to": None, "digest": headers.get("warc-payload-digest")})
        rows[-1] |= {"segment": int(headers["warc-segment-number"]), "total": total and int(total), "block": block, "payload": None, "intact": None}
    return payload, rows


def test_segments_join_in_any_order_and_only_if_complete():
    payload, rows = segments()
    (whole,) = web_archives.join_segments(rows[::-1])
    assert whole["payload"] == payload and whole["intact"] and len(rows) > 5
    damaged = [dict(row, block=row["block"].replace(b"page", b"Page")) for row in rows]
    for broken in (rows[1:], rows[:3] + rows[4:], rows[:-1], damaged):
        (found,) = web_archives.join_segments(broken)
        assert found["payload"] is None and not found["intact"]


def test_foreign_archives():
    """Made-up records as other writers store them: members compressed one by one, folded headers, chunk extensions."""
    http = b"HTTP/1.1 200 OK\r\nTRANSFER-ENCODING: Chunked\r\n\r\n3;a=b\r\nabc\r\n2\r\nde\r\n0\r\n\r\n"
    one = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x>\r\nX-Note: two\r\n lines\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (len(http), http)
    found = list(web_archives.parse_records(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(gzip.compress(one) * 2)))))
    assert len(found) == 2 and found[0][0]["x-note"] == "two lines"
    assert web_archives.http_payload(found[1][1]) == b"abcde"
    assert web_archives.http_payload(b"HTTP/1.1 200 OK\r\n\r\nplain") == b"plain"
    assert web_archives.http_payload(http[:-12]) is None
