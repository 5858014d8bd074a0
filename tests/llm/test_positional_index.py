"""Phrase and proximity search against a word-by-word scan."""

import random
import re

from unfurl.llm import positional_index as index
from unfurl.session import materialize

# Made-up benchmark items and documents over a tiny vocabulary, so that phrases overlap and repeat.
ITEMS = [(1, "a b c d e"), (2, "B-c, a é"), (10, "d"), (10, "d"), (3, ""), (4, None), (None, "a b"), (5, "a a a a"), (6, "q r s t")]


def documents():
    draw = random.Random(3)
    texts = [" ".join(draw.choices("abcdeé", k=draw.choice([0, 1, 3, 9, 40]))) for _ in range(80)]
    texts += ["A b, C d\ne a", "a a a a a", "", None, "q r x s t", "b" * 3000 + " d"]
    return list(enumerate(texts)) + [(0, texts[0]), (None, "a b c d e")]


def words(value):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))


def scanned(text, width):
    found, hit, tokens = set(), set(), words(text)
    for item, value in ITEMS:
        phrase = words(value)
        for first in range(max(1, len(phrase) - width + 1) if phrase and item is not None else 0):
            window = phrase[first : first + width]
            for at in range(len(tokens) - len(window) + 1):
                if tokens[at : at + len(window)] == window:
                    found.add(str(item))
                    hit |= set(range(at, at + len(window)))
    return len(tokens), len(hit), sorted(found)


def rows(found):
    return sorted(((r.doc_id, r.n_words, r.n_hit, r.items) for r in found.collect()), key=str)


def test_phrases_match_a_scan_in_one_or_many_blocks(frame):
    docs = frame([(i, t, "x") for i, t in documents()], "doc_id bigint, text string, items string")
    items = frame(ITEMS, "item_id bigint, text string")
    stored = index.build_index(docs)
    expected = sorted(((i, *scanned(t, 3)) for i, t in documents()), key=str)
    assert rows(index.search(stored, items, width=3)) == expected
    assert rows(index.search(stored, items, width=3, slack=1, block_windows=2)) == expected
    assert rows(index.search_once(docs, items, width=3, block_windows=2)) == expected


def test_proximity_allows_a_word_to_be_out_of_place(frame):
    docs = frame([(1, "q r x s t"), (2, "q r s t"), (3, "q r x x x x s t")], "doc_id bigint, text string")
    items = frame([(6, "q r s t")], "item_id bigint, text string")
    found = index.search(index.build_index(docs), items, width=4, slack=1).collect()
    assert {r.doc_id: (r.items, r.near_items) for r in found} == {1: ([], ["6"]), 2: (["6"], []), 3: ([], [])}


def test_decontaminate_keeps_clean_documents_and_columns(frame):
    docs = frame([(1, "x a b c d", "s"), (2, "clean text", None), (None, "a b c", "s")], "doc_id bigint, text string, _hit string")
    kept = index.decontaminate(docs, frame([(1, "a b c")], "item_id bigint, text string"), width=3)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, None}


def test_decontaminate_stores_only_ids(frame, monkeypatch):
    stored = []
    monkeypatch.setattr(index, "materialize", lambda rows, purpose: stored.append(rows.columns) or materialize(rows, purpose))
    docs = frame([(1, "x a b c d"), (2, "clean text")], "doc_id bigint, text string")
    assert index.decontaminate(docs, frame([(1, "a b c")], "item_id bigint, text string"), width=3).count() == 1
    assert stored == [["doc_id"]]


def test_empty_tables(frame):
    docs = frame([], "doc_id bigint, text string")
    items = frame([], "item_id bigint, text string")
    assert index.search(index.build_index(docs), items).count() == 0
    assert index.search(index.build_index(frame([(1, "a")], "doc_id bigint, text string")), items).first().n_hit == 0
