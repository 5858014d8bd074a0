"""Word splitting, shingles and cached tokenizing against plain per-text code."""

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from unfurl.llm import text, tokens

# Made-up texts with odd spacing, marks, accents, long runs and empty values.
ODD = ["", None, "a", "  two  words ", "don't stop\n\n now, Ça va?\tété, x×,y", "a  b  c", "漢字 かな ", "x" * 5000, "1,250.00 + é! <|endoftext|>", "x <|endoftext|> y", "a<|endoftext|><|endoftext|>  b<|startoftext|>\nC", "<|endoftext", "|>"]


def split(texts, size=64):
    column = pa.array(texts, pa.string())
    return [part for part in text.slices(column, size)]


def test_words_match_regex_in_every_text():
    is_word = ~text.byte_class(text.WHITESPACE)
    found = []
    for part in split(ODD):
        words = text.split_words(part, is_word)
        raw = part.data.tobytes()
        for i in range(len(part)):
            span = slice(words.bounds[i], words.bounds[i + 1])
            found.append([raw[a:b].decode() for a, b in zip(words.starts[span], words.ends[span], strict=True)])
    assert found == [re.findall(r"[^\x20\x09-\x0D]+", value or "") for value in ODD]


def test_equal_words_share_a_hash_and_others_do_not():
    part = split(["b a ab", "a ba b"], 1000)[0]
    hashes = text.split_words(part, ~text.byte_class(text.WHITESPACE)).hashes
    assert hashes[1] == hashes[3] and hashes[0] == hashes[5] and len(np.unique(hashes)) == 4


def test_shingle_sets_count_distinct_runs():
    part = split(["a b c a b c", "a b", "", "c"], 1000)[0]
    sets = list(text.shingle_sets(text.split_words(part, ~text.byte_class(text.WHITESPACE)), 3))
    assert [len(found) for found in sets] == [3, 1, 0, 1]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_tokenizer_equals_encoding_whole_texts(name):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    cached = tokens.tokenizer(tokens.vocabulary(name))
    pieces = [*"aAbé×ß, .'s\n\t\r  ́漢9Σς!=<\x0b\x1c\x85", "<|endoftext|>"]

    @settings(max_examples=150, deadline=None)
    @given(st.lists(st.text(st.sampled_from("aAbé×ß, .'s\n\t\r  ́漢9Σς!=<\x0b\x1c\x85"), max_size=40), min_size=1, max_size=4))
    def same(texts):
        for part in split(texts + ODD, 200):
            ids, bounds = cached.encode(part)
            for i, value in enumerate(part.texts().to_pylist()):
                assert ids[bounds[i] : bounds[i + 1]].tolist() == model.encode(value, add_special_tokens=False).ids

    same()
