"""Rearrange texts for fill-in-the-middle training, and restore them exactly.

A text is cut into units (a word with the white space before it; white space at the end is a unit too). Two
cuts, drawn from a hash of the seed and the document id, split it into prefix, middle and suffix. Sentinels
mark the parts, and the parts change places:

========  ================================================
plain     the text as it is
psm       ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
spm       ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
========  ================================================

The sentinels are inserted while the parts are still in their order. Two neighbouring blocks of the byte array
then change places by three reversals: of the one, of the other, and of both together. Restoring does the same
backwards. A task holds a slice of texts at a time, and the longest text bounds that.

Defined results: a NULL text counts as empty, and an empty one stays plain, as does a text that holds a sentinel
already. Repeated rows give equal results. Rows without id are drawn as if their id were empty. Other columns are
not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unfurl.llm import text

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
IS_WORD = ~text.byte_class(text.WHITESPACE)

REARRANGED = "doc_id bigint, n long, form string, prefix_chars long, middle_chars long, output string"


def swap_blocks(data: np.ndarray, first: int, middle: int, last: int) -> None:
    """Exchange the blocks ``first:middle`` and ``middle:last`` of a byte array in place."""
    for start, end in ((first, middle), (middle, last), (first, last)):
        half = (end - start) // 2
        head = data[start : start + half].copy()
        data[start : start + half] = data[end - half : end][::-1]
        data[end - half : end] = head[::-1]


def unit_ends(value: np.ndarray) -> np.ndarray:
    """Where each unit of a text ends, in bytes."""
    inside = IS_WORD[value]
    ends = np.flatnonzero(inside & ~np.append(inside[1:], False)) + 1
    return ends if not len(value) or inside[-1] else np.append(ends, len(value))


def _draws(seed: int, doc_id: int | None) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def _characters(value: bytes | bytearray) -> int:
    return len(value) - int(np.count_nonzero((np.frombuffer(value, np.uint8) & 0xC0) == 0x80))


def rearrange_text(value: bytes, doc_id: int | None, seed: int, percent: int, spm_percent: int) -> tuple:
    """Units, form, characters of prefix and middle (None if plain), and the new text."""
    ends = unit_ends(np.frombuffer(value, np.uint8))
    one, other, chosen, order = _draws(seed, doc_id)
    if not value or chosen % 100 >= percent or any(mark in value for mark in (PREFIX, SUFFIX, MIDDLE)):
        return len(ends), "plain", None, None, value
    cuts = sorted((one % (len(ends) + 1), other % (len(ends) + 1)))
    a, b = (int(ends[cut - 1]) if cut else 0 for cut in cuts)
    counts = _characters(value[:a]), _characters(value[a:b])
    data = bytearray(value)
    data[b:b] = SUFFIX
    data[a:a] = MIDDLE
    data[0:0] = PREFIX
    a, b = a + len(PREFIX), b + len(PREFIX) + len(MIDDLE)
    spm = order % 100 < spm_percent
    swap_blocks(np.frombuffer(data, np.uint8), 0 if spm else a, b, len(data))
    return len(ends), "spm" if spm else "psm", *counts, data


def restore_text(output: bytes, form: str) -> bytes | bytearray:
    """The text that a rearranged one was made from."""
    if form == "plain":
        return output
    data = bytearray(output)
    # The suffix was moved to the front of what it had followed; the last block went behind it.
    start = data.index(SUFFIX)
    moved = data.index(PREFIX if form == "spm" else MIDDLE)
    swap_blocks(np.frombuffer(data, np.uint8), start, moved, len(data))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        place = data.index(mark)
        del data[place : place + len(mark)]
    return data


def _strings(values: list) -> pa.Array:
    return pa.array([bytes(value) for value in values], pa.binary()).cast(pa.string())


def rearrange(docs: DataFrame, seed: int = 42, percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """Rearrange about ``percent`` of the documents, ``spm_percent`` of these with the suffix first.

    Returns per document ``doc_id``, ``n`` (units), ``form``, ``prefix_chars`` and ``middle_chars`` (NULL if plain)
    and the new text as ``output``.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch.column(1)):
                ids = batch.column(0).slice(part.first, len(part))
                data, bounds = part.data.tobytes(), part.offsets.tolist()
                rows = [
                    rearrange_text(data[a:b], doc_id, seed, percent, spm_percent)
                    for doc_id, a, b in zip(ids.to_pylist(), bounds[:-1], bounds[1:], strict=True)
                ]
                n, form, prefix, middle, output = zip(*rows, strict=True)
                columns = [ids, pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), _strings(output)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return text.texts_of(docs).mapInArrow(work, REARRANGED)


def restore(rearranged: DataFrame) -> DataFrame:
    """Add the column ``restored``, the original text, found from ``form`` and ``output`` alone."""
    names = rearranged.columns

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = batch.column(names.index("form")).to_pylist()
            for part in text.slices(batch.column(names.index("output"))):
                data, bounds = part.data.tobytes(), part.offsets.tolist()
                found = [restore_text(data[a:b], form) for form, a, b in zip(forms[part.first : part.last], bounds[:-1], bounds[1:], strict=True)]
                rows = batch.slice(part.first, len(part))
                yield pa.RecordBatch.from_arrays([*rows.columns, _strings(found)], names=[*names, "restored"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in rearranged.dtypes)
    return rearranged.withColumn("output", F.coalesce("output", F.lit(""))).mapInArrow(work, f"{schema}, restored string")
