"""Ranked documents against scoring every document with plain code."""

import math
import random
import re
from collections import Counter

import pytest

from unfurl.llm import ranked_search


def words(value):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))


def brute(docs, items, size):
    counted = [(i, Counter(words(t))) for i, t in docs if i is not None]
    counted = [(i, c) for i, c in counted if c]
    total, length = len(counted), sum(sum(c.values()) for _, c in counted)
    holders = Counter(term for _, c in counted for term in c)
    found = []
    for item, terms in items.items():
        scores = []
        for i, c in counted:
            m = 50 + (50 * sum(c.values()) * total) // length
            score = 0
            for term in terms & c.keys():
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * holders[term] + 1)))
                score += weight * ((1000000000 * c[term]) // (1000 * c[term] + 20 * m))
            if score > 0:
                scores.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:size], 1)]
    return sorted(found)


@pytest.mark.parametrize("most_terms", [40, 50_000])
def test_ranks_equal_scoring_every_document(frame, most_terms):
    """Made-up texts: frequent and rare words, copies, long texts, repeated rows, odd values."""
    draw = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)] + ["Ça", "漢字", "don't"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [" ".join(draw.choices(vocabulary, weights, k=draw.choice([1, 5, 40, 200, 3000]))) for _ in range(400)]
    texts += [texts[3]] * 30 + [None, "", " ... ", "w5 " * 5000]
    docs = list(enumerate(texts)) + [(3, texts[3]), (None, "w5 w6"), (5000, "W7")]
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.choice([1, 3, 12])))) for i in range(25)]
    items += [(30, "w1 w1 w2"), (30, "w1 w1 w2"), (31, "unknown"), (32, None), (None, "w1"), (33, "w3"), (33, "w9"), (34, "--")]
    expected = {}
    for item, value in items:
        if item is not None:
            expected.setdefault(item, set()).update(words(value))
    rows = frame([(i, t, 1) for i, t in docs], "doc_id bigint, text string, score int")
    found = ranked_search.search(ranked_search.build_index(rows), rows, frame(items, "id bigint, text string"), 10, most_terms=most_terms)
    assert found.columns == ["query_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == brute(docs, expected, 10)


def test_empty_tables(frame):
    docs, items = (frame([(1, "a b")], f"{name} bigint, text string") for name in ("doc_id", "id"))
    none = docs.limit(0)
    assert ranked_search.search(ranked_search.build_index(none), none, items).count() == 0
    assert ranked_search.search(ranked_search.build_index(docs), docs, items.limit(0)).count() == 0
