"""Spans of personal data against plain regular expressions, and masking."""

import random
import re

from pyspark.sql import functions as F

from unfurl.llm import personal_data as personal

# Made-up fragments that look like personal data, or nearly.
FRAGMENTS = [
    "a.b@mail.example.com", "x@y", "_@a.b-c.d_e@f.g", "@@", "1.2.3.4", "1.2.3.4.5.6.7.8", "300.1.1.1", "001.2.3.255", "4539 1488 0343 6467",
    "4539148803436468", "4539-1488-0343-6467 12", "+1 (974) 555-3436", "+1 2", "+49 30 1234567890123456", "++1-234-567-890", "é", "漢字", "word", "\n", "  ",
    "\x01", "\x02", "12", ",", "𝕏",
]


def luhn(digits):
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        total += digit if i % 2 == 0 else (2 * digit - 9 if digit > 4 else 2 * digit)
    return total % 10 == 0


CHECKS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(x) <= 255 for x in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v, d: 13 <= len(d) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 9 <= len(d) <= 15),
}


def expected(text):
    found = []
    for kind, (pattern, check) in CHECKS.items():
        for match in re.finditer(pattern, text or ""):
            if check(match[0], re.sub("[^0-9]", "", match[0])):
                found.append(f"{kind}:{match.start()}:{match.end()}")
    return ",".join(found)


def test_base_spans_match_plain_regular_expressions(frame):
    draw = random.Random(2)
    texts = ["".join(draw.choice(FRAGMENTS) + draw.choice(["", " ", "x"]) for _ in range(draw.choice([1, 3, 12]))) for _ in range(400)]
    texts += [None, "", "1" * 20_000, "a" * 50_000, "a." * 20_000 + "@", "1 " * 20_000]
    docs = frame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, spans int")
    base = personal.as_text(F.filter("spans", lambda span: span["base"])).alias("base")
    found = {r.doc_id: r.base for r in personal.find(docs).select("row.doc_id", base).collect()}
    assert found == {i: expected(t) for i, t in enumerate(texts)}


def test_classifier_adds_supported_candidates_and_masks_them(frame):
    rows = [(i, f"mail a{i}@example.com or call +1 974 555 34{i % 90 + 10}, ip 10.0.0.{i % 200}") for i in range(300)]
    rows += [(1000 + i, f'the token = "04dbebab91ab85687d{i % 90 + 10}"') for i in range(40)]
    rows += [(2000, "order 4539148803436468 of page 12"), (2001, None), (None, "plain")]
    masked = {r.doc_id: r.text for r in personal.mask(frame(rows, "doc_id int, text string")).collect()}
    assert masked[0] == "mail [email] or call [phone], ip [ip]"
    assert masked[1000] == 'the token = "[secret]"'
    assert masked[2000] == "order 4539148803436468 of page 12" and masked[2001] is None and masked[None] == "plain"


def test_empty_table_keeps_its_columns(frame):
    docs = frame([], "doc_id int, text string, spans string")
    assert personal.mask(docs).columns == docs.columns and personal.mask(docs).count() == 0
