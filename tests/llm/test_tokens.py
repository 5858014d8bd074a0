"""New pieces go to the encoder in portions, which bounds the memory of its results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from unfurl.llm import text, tokens


def test_many_new_pieces_are_encoded_in_portions():
    encoder = tokens.PieceTokenizer(tokens.vocabulary("word_bpe_49k.json"))
    model, sizes = encoder.model, []

    class Watched:
        def encode_batch_fast(self, pieces, **options):
            sizes.append(len(pieces))
            return model.encode_batch_fast(pieces, **options)

    encoder.model = Watched()
    texts = [" ".join(f"w{i}" for i in range(5 * tokens.PIECES_AT_ONCE)), "", "w1 w2"]
    (part,) = text.slices(pa.array(texts), 1 << 24)
    ids, bounds = encoder.encode(part)
    expected = [model.encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == expected
    assert np.sum(sizes) > 5 * tokens.PIECES_AT_ONCE and max(sizes) <= tokens.PIECES_AT_ONCE
