"""Removal of repeated passages against a plain search over sentences."""

import random

from unfurl.llm.repeated_passages import LEAST_WORDS, remove_repeats



def expected(docs):
    """Keep a sentence unless a span over it occurred earlier, in id order."""
    seen, kept = set(), {}
    for i, lines in sorted(docs.items()):
        gone, words = set(), [line.split() for line in lines]
        for first in range(len(lines)):
            end, size = first, 0
            while end < len(lines) and (size < LEAST_WORDS or end < first + 2):
                size, end = size + len(words[end]), end + 1
            if size >= LEAST_WORDS and end >= first + 2:
                span = tuple(w for line in words[first:end] for w in line)
                if span in seen:
                    gone |= set(range(first, end))
                seen.add(span)
        kept[i] = ("".join(line for n, line in enumerate(lines) if n not in gone), len(lines), len(gone))
    return kept


def test_repeats_match_a_plain_search(frame):
    draw = random.Random(4)
    # Made-up sentences with different ends; some passages are put into several documents.
    sentence = lambda: " ".join("".join(draw.choices("abcdeé", k=5)) for _ in range(draw.choice([1, 6, 9, 20]))) + draw.choice([". ", "!\n", "\n", "?  "])
    passages = [[sentence() for _ in range(draw.choice([2, 4, 7]))] for _ in range(6)]
    docs = {}
    for i in range(120):
        lines = [sentence() for _ in range(draw.choice([0, 1, 5]))]
        for _ in range(draw.choice([0, 1, 1, 3])):
            lines += draw.choice(passages) + [sentence()]
        docs[i] = lines
    rows = [(i, "".join(lines), "x") for i, lines in docs.items()]
    found = remove_repeats(frame(rows, "doc_id bigint, text string, spans string")).collect()
    assert {r.doc_id: (r.text, r.n_sentences, r.n_removed) for r in found} == expected(docs)


def test_odd_rows_and_empty_tables(frame):
    text = "one two three four five six. " * 9
    found = remove_repeats(frame([(1, None), (2, ""), (None, text), (3, "x" * 9000)], "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {1: None, 2: "", None: "one two three four five six. ", 3: "x" * 9000}
    assert remove_repeats(frame([], "doc_id bigint, text string")).count() == 0


def test_passages_of_one_sentence_or_none_are_removed(frame):
    draw = random.Random(8)
    # Made-up words: a passage without any sentence end, alone, as one sentence, and inside longer runs.
    words = lambda n: ["".join(draw.choices("abcdefgh", k=6)) for _ in range(n)]
    passage, before, after = words(60), words(30), words(30)
    texts = [" ".join(passage), " ".join(passage), "New here. " + " ".join(passage) + ". Also new.", " ".join(before + passage + after)]
    texts[0] += "."
    texts[2] = texts[2].replace("New here. ", "New here.\n")
    found = {r.doc_id: r for r in remove_repeats(frame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    assert found[0].text == texts[0] and found[0].n_removed == 0
    assert len(found[1].text.split()) < 15 and found[1].n_removed == 1
    assert found[2].text == "New here.\nAlso new." and (found[2].n_sentences, found[2].n_removed) == (3, 1)
    left = found[3].text.split()
    assert left[:30] == before and left[-30:] == after and len(left) < 60 + 30
