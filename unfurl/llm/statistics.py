"""Statistics of whole texts that quality models and rules read, computed with numpy.

Every document gives one row, with its texts' bytes read once. NULL counts as empty; an empty text has
zeros throughout. Other columns of the input are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unfurl.llm import text

IS_WORD = ~text.byte_class(text.WHITESPACE)
IN_LINE = ~text.byte_class(b"\n")
REPEAT_WIDTH = 5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

#: Kinds of bytes whose share of the text is a statistic.
KINDS = {
    "letter": bytes(range(0x61, 0x7B)),
    "capital": bytes(range(0x41, 0x5B)),
    "digit": bytes(range(0x30, 0x3A)),
    "symbol": b"#*$%&|<>",
    "stop": b".,;:",
    "mark": b"!?\"'()[]{}/\\=+-_@~^`",
    "blank": b" \t\r\x0b\x0c",
    "line_end": b"\n",
    "accented": bytes(range(0xC0, 0x100)),
}
SHARES = [f"{kind}_share" for kind in KINDS]
RATIOS = ["word_length", "line_words", "dup_line_share", "repeat_share", "distinct_share"]
FEATURES = ["n_words", *SHARES, *RATIOS]

SCHEMA = ", ".join(["doc_id bigint", *(f"{c} bigint" for c in COUNTS), *(f"{c} double" for c in SHARES + RATIOS)])


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each text's values."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def _owned(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return text.mix(hashes ^ text.mix(owner.astype(np.uint64) + np.uint64(1)))


def _slice_statistics(part: text.Slice) -> dict[str, np.ndarray]:
    size, rows = len(part), np.arange(len(part))
    kind = np.full(256, len(KINDS))
    for number, members in enumerate(KINDS.values()):
        kind[list(members)] = number
    place = np.repeat(rows * (len(KINDS) + 1), np.diff(part.offsets)) + kind[part.data]
    kinds = np.bincount(place, minlength=size * (len(KINDS) + 1)).reshape(size, -1)

    words = text.split_words(part, IS_WORD)
    owner = np.repeat(rows, words.counts)
    starts_character = (part.data & 0xC0) != 0x80
    word_chars = _sums(IS_WORD[part.data] & starts_character, part.offsets)

    hashed = text.windows(words.hashes, REPEAT_WIDTH)
    whole = np.flatnonzero(owner[: len(hashed)] == owner[REPEAT_WIDTH - 1 :])
    _, which, times = np.unique(_owned(hashed[whole], owner[whole]), return_inverse=True, return_counts=True)
    repeated = whole[times[which] > 1]
    edges = np.bincount(repeated, minlength=len(owner) + 1) - np.bincount(repeated + REPEAT_WIDTH, minlength=len(owner) + 1)
    repeat_words = _sums(np.cumsum(edges[:-1]) > 0, words.bounds)

    lines = text.split_words(part, IN_LINE)
    visible = np.concatenate(([0], np.cumsum(IS_WORD[part.data])))
    worded = visible[lines.ends] > visible[lines.starts]
    line_owner = np.repeat(rows, lines.counts)[worded]
    _, first = np.unique(_owned(lines.hashes[worded], line_owner), return_index=True)
    n_lines = np.bincount(line_owner, minlength=size)

    found = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": kinds[:, list(KINDS).index("symbol")],
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(line_owner[first], minlength=size),
        "n_repeat_words": repeat_words,
    }
    some = lambda values: np.maximum(values, 1)
    found |= {name: kinds[:, i] / some(kinds.sum(axis=1)) for i, name in enumerate(SHARES)}
    found["word_length"] = word_chars / some(words.counts)
    found["line_words"] = words.counts / some(n_lines)
    found["dup_line_share"] = found["n_dup_lines"] / some(n_lines)
    found["repeat_share"] = repeat_words / some(words.counts)
    _, first = np.unique(_owned(words.hashes, owner), return_index=True)
    found["distinct_share"] = np.bincount(owner[first], minlength=size) / some(words.counts)
    return found


def statistics(docs: DataFrame) -> DataFrame:
    """One row of statistics per document, in columns ``doc_id``, ``COUNTS``, ``SHARES`` and ``RATIOS``.

    ``n_dup_lines`` counts lines with a word that equal an earlier line of the text, ``n_repeat_words``
    the words inside runs of five words that the text holds twice or more.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch.column(1)):
                found = _slice_statistics(part)
                ids = batch.column(0).slice(part.first, len(part))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, found.values())], names=["doc_id", *found])

    return text.texts_of(docs).mapInArrow(text.tidy(measure), SCHEMA)


def labelled_sample(measured: DataFrame, labels: DataFrame, label: str, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and 0/1 labels of at most ``limit`` labelled rows, drawn by a hash of the id."""
    known = labels.select("doc_id", F.col(label).cast("double").alias("_label")).dropna().dropDuplicates(["doc_id"])
    rows = measured.select("doc_id", *(F.col(c).cast("double") for c in FEATURES)).join(known, "doc_id")
    drawn = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).drop("doc_id").toArrow()
    table = np.stack([drawn.column(c).to_numpy() for c in range(len(FEATURES) + 1)], axis=1)
    return table[:, :-1], table[:, -1]
