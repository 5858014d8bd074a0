"""Fill-in-the-middle texts against plain string code, and their exact way back."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from unfurl.llm import fill_in_middle

UNITS = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"


def expected(value, doc_id):
    units = re.findall(UNITS, value)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not value or re.search("<[PSM]>", value) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, value
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@settings(max_examples=500, deadline=None)
@given(st.text(st.sampled_from("ab é漢\n\t<>PSM\x0b\x85"), max_size=30), st.integers(0, 10**6))
def test_text_equals_string_code_and_comes_back(value, doc_id):
    *facts, output = fill_in_middle.rearrange_text(value.encode(), doc_id, 42, 50, 80)
    assert (*facts, output.decode()) == expected(value, doc_id)
    assert fill_in_middle.restore_text(bytes(output), facts[1]).decode() == value


def test_swapped_blocks_of_any_size():
    import numpy as np

    for first, middle, last in [(0, 0, 5), (1, 3, 8), (2, 7, 8), (0, 8, 8), (3, 3, 3)]:
        data = np.arange(8, dtype=np.uint8)
        fill_in_middle.swap_blocks(data, first, middle, last)
        rows = list(range(8))
        assert data.tolist() == rows[:first] + rows[middle:last] + rows[first:middle] + rows[last:]


def test_documents_with_odd_rows(frame):
    """Made-up rows: NULL and empty texts, repeated rows, no id, a very long text, a column named like a result."""
    texts = [None, "", " ", "one", "has <S> inside", "a b\n c " * 40, "x " * 400_000, "漢字 かな é  "]
    rows = [(i, t, "x") for i, t in enumerate(texts * 6)] + [(5, "a b", "y")] * 2 + [(None, "a b c", "z")]
    docs = frame(rows, "doc_id bigint, text string, form string")
    found = fill_in_middle.restore(fill_in_middle.rearrange(docs)).collect()
    key = lambda row: tuple(map(repr, row))
    assert sorted((tuple(r)[:6] for r in found), key=key) == sorted(((i, *expected(t or "", "" if i is None else i)) for i, t, _ in rows), key=key)
    assert sorted(r.restored for r in found) == sorted(t or "" for _, t, _ in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle.rearrange(docs.limit(0)).count() == 0
