"""Near-duplicate groups against comparing all pairs of shingle sets."""

import random
import re

from unfurl.llm.components import connected_components
from unfurl.llm.near_duplicates import deduplicate, near_duplicates


def shingles(value):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(docs):
    sets = {i: shingles(t) for i, t in docs if i is not None}
    root = dict.fromkeys(sets)
    for i in sorted(sets):
        if root[i] is None:
            root[i], todo = i, [i]
            while todo:
                a = todo.pop()
                for b in sets:
                    shared = len(sets[a] & sets[b])
                    if root[b] is None and shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
                        root[b] = i
                        todo.append(b)
    return {i: (len(sets[i]), root[i]) for i in sets}


def documents():
    """Made-up texts: groups of copies with a few changed words, a shared passage, odd values."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefg", k=4))
    passage = " ".join(word() for _ in range(12))
    texts = ["", None, " \n", "a b", "A  b", "b a", "one", "x" * 9000]
    for _ in range(25):
        base = [word() for _ in range(draw.choice([8, 60, 150]))]
        for _ in range(draw.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(draw.choice([0, 1, 1, 2, 4])):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [" ".join([word(), word(), passage, word(), word()]) for _ in range(30)]
    draw.shuffle(texts)
    return list(enumerate(texts))


def test_groups_equal_comparing_all_pairs(frame):
    docs = documents()
    found = near_duplicates(frame([(i, t, "x") for i, t in [*docs, (None, "a b")]], "doc_id bigint, text string, label string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == brute(docs)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found if r.doc_id is not None)
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)]


def test_edited_copies_are_joined_by_their_original(frame):
    """Made-up copies, each like the original but not like each other, in a crowd larger than a block."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefghij", k=6))
    original = [word() for _ in range(300)]
    texts = [" ".join(original)]
    for _ in range(5000):
        copy = list(original)
        for place in draw.sample(range(300), 4):
            copy[place] = word()
        texts.append(" ".join(copy))
    draw.shuffle(texts)
    found = near_duplicates(frame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.component_id for r in found} == {0} and len(found) == 5001


def test_deduplicate_keeps_one_of_each_group_and_the_columns(frame):
    docs = frame([(2, "a b", 1), (1, "A b", None), (3, "c", 1), (None, None, 1)], "doc_id bigint, text string, class int")
    kept = deduplicate(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 3, None}
    assert deduplicate(docs.limit(0)).count() == 0


def test_components_of_long_chains_and_stars_over_partitions(frame):
    draw = random.Random(1)
    chain = [(i, i + 1) for i in range(100, 160)] + [(0, i) for i in range(1, 50)] + [(7, 7)]
    draw.shuffle(chain)
    found = connected_components(frame(chain, "a bigint, b bigint", 9)).collect()
    assert {r.node: r.root for r in found} == {i: 100 for i in range(101, 161)} | {i: 0 for i in range(1, 50)}
