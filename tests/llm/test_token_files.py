"""Round trips of Simple-8b words and of whole token files."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from unfurl.llm import simple8b, token_files, tokens
from unfurl.session import work_dir

NUMBER = st.one_of(st.integers(0, 1), st.integers(0, 40), st.integers(0, 60_000), st.integers(0, 2**64 - 1))


@settings(max_examples=200, deadline=None)
@given(st.lists(NUMBER, max_size=200))
def test_numbers_survive_packing(numbers):
    words, escapes = simple8b.encode(np.array(numbers, np.uint64))
    assert simple8b.decode(words, escapes).tolist() == numbers


def test_small_numbers_share_words():
    assert len(simple8b.encode(np.zeros(600, np.uint64))[0]) == 10
    assert len(simple8b.encode(np.full(40, 30_000, np.uint64))[0]) == 10


@pytest.mark.parametrize("block_bytes", [40, 1 << 20])
def test_documents_survive_in_id_order(spark, frame, block_bytes):
    from tokenizers import Tokenizer

    definition = tokens.vocabulary("byte_bpe_50k.json")
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {i: ["some words", "", None, "ça va? " * 300, "x" * 4000][i % 5] for i in range(-3, 60)}
    docs = frame([(i, t, 1) for i, t in texts.items()], "doc_id bigint, text string, start int")
    path = work_dir(spark, "tokens")
    token_files.write_tokens(docs, path, definition, end_id=2, block_bytes=block_bytes)
    found = {r.doc_id: r for r in token_files.read_tokens(spark, path).collect()}
    start = 0
    for i, value in sorted(texts.items()):
        ids = [*model.encode(value or "", add_special_tokens=False).ids, 2]
        expected = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids)
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32, found[i].ids) == expected
        start += len(ids)


def test_repeated_and_missing_ids_and_empty_tables(spark, frame):
    definition = tokens.vocabulary("byte_bpe_50k.json")
    for rows in ([(1, "a"), (1, "a"), (None, "b c")], []):
        path = work_dir(spark, "tokens")
        token_files.write_tokens(frame(rows, "doc_id bigint, text string"), path, definition, end_id=2)
        found = sorted((r.start, r.doc_id) for r in token_files.read_tokens(spark, path, with_ids=False).collect())
        assert [i for _, i in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
