"""Tokenize whole text columns with a `tokenizers` vocabulary, encoding each repeated word once.

Byte-pair encoders treat the pieces between word boundaries independently of each other. So texts
are cut at places that are boundaries for every word-splitting vocabulary (before a space or line
break that follows a visible character, and between an ASCII letter and punctuation), each
distinct piece is encoded once per Python worker, and ids are gathered with numpy. The special tokens of a
vocabulary stay in one piece. The result equals encoding each whole text.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

from unfurl.llm.text import Slice

#: Distinct pieces that one worker remembers before it starts over, about 300 bytes each.
CACHED_PIECES = 1_000_000
#: Pieces encoded in one call. Its results take far more memory than the ids that are kept of them.
PIECES_AT_ONCE = 2_000


def vocabulary(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file, to be sent to the executors, which then need no such folder."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def tokenizer(definition: str, cached_pieces: int = CACHED_PIECES) -> PieceTokenizer:
    """The worker's tokenizer for a vocabulary; its cache lives as long as the worker."""
    return PieceTokenizer(definition, cached_pieces)


def _cuts(part: Slice, whole: list[bytes]) -> np.ndarray:
    """Where the pieces of a slice begin and end. Each of ``whole`` is a piece of its own."""
    data = part.data
    ascii_letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    visible = (data > 32) & (data < 127)
    mark = visible & ~ascii_letter & ~((data >= 48) & (data <= 57))
    # Two-byte characters that start with 0xC3 or more are never white space.
    ends_visible = visible.copy()
    ends_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (((data[1:] == 32) | (data[1:] == 10)) & ends_visible[:-1]) | (mark[1:] & ascii_letter[:-1])
    if whole:
        joined = data.tobytes()
        for value in whole:
            start = joined.find(value)
            while start >= 0:
                cut[start + 1 : start + len(value)] = False
                cut[[start, start + len(value)]] = True
                start = joined.find(value, start + len(value))
    cut[part.offsets] = True
    return np.flatnonzero(cut)


class PieceTokenizer:
    """Encodes slices of texts, remembering the ids of every piece seen."""

    def __init__(self, definition: str, cached_pieces: int = CACHED_PIECES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks are the parallelism
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(definition)
        self.special = [token.content.encode() for token in self.model.get_added_tokens_decoder().values()]
        self.cached_pieces = cached_pieces
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.begins = array("I"), array("q", [0])

    def _learn(self, pieces: list[str]) -> None:
        for first in range(0, len(pieces), PIECES_AT_ONCE):
            portion = pieces[first : first + PIECES_AT_ONCE]
            for piece, encoded in zip(portion, self.model.encode_batch_fast(portion, add_special_tokens=False), strict=True):
                self.known[piece] = len(self.known)
                self.ids.extend(encoded.ids)
                self.begins.append(len(self.ids))

    def encode(self, part: Slice) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts of a slice in order, and where each text's ids begin (and end)."""
        cuts = _cuts(part, self.special)
        if len(part.data) == 0:
            return np.zeros(0, np.uint32), np.zeros(len(part) + 1, np.int64)
        offsets = pa.py_buffer(cuts.astype(np.int32))
        pieces = pa.StringArray.from_buffers(len(cuts) - 1, offsets, pa.py_buffer(part.data)).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self.known) > self.cached_pieces:
            self._forget()
        self._learn([piece for piece in distinct if piece not in self.known])
        place = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        begins, ids = np.frombuffer(self.begins, np.int64), np.frombuffer(self.ids, np.uint32)
        which = place[pieces.indices.to_numpy()]
        source, length = begins[which], begins[which + 1] - begins[which]
        ends = np.concatenate(([0], np.cumsum(length)))
        gather = np.repeat(source - ends[:-1], length) + np.arange(ends[-1])
        return ids[gather], ends[np.searchsorted(cuts, part.offsets)]
