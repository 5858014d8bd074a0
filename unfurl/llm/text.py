"""Words, word hashes and shingles of whole Arrow text columns, computed with numpy.

A text column arrives from Spark as one UTF-8 buffer with offsets. Every function here works on
that buffer, so no Python object is made per word. Texts are handled in slices of a few megabytes
(:func:`slices`), which bounds a task's memory whatever the batch holds; a single text longer than
that forms its own slice and is never cut.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 19
BATCH_ROWS = 1_000
BATCH_BYTES = 4 << 20

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])

#: Odd multipliers of the word and shingle hashes (taken modulo 2**64).
BYTE_FACTOR = 0x9E3779B97F4A7C15
WORD_FACTOR = 0xD6E8FEB86659FD93


def small_batches(rows: DataFrame) -> DataFrame:
    """The same rows, to be read by Python tasks in Arrow batches that suit long values.

    At most ``BATCH_ROWS`` rows and ``BATCH_BYTES`` travel at a time (one longer row travels alone). These are
    settings of the session and bound what each task holds; smaller settings are kept.
    """
    conf = rows.sparkSession.conf
    if not 0 < int(conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) <= BATCH_ROWS:
        conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    if not 0 < int(conf.get("spark.sql.execution.arrow.maxBytesPerBatch").rstrip("b")) <= BATCH_BYTES:
        conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return rows


def texts_of(docs: DataFrame) -> DataFrame:
    """The columns ``doc_id`` and ``text``, ready to be read by Python tasks in small batches."""
    return small_batches(docs).select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def tidy(step: Step) -> Step:
    """The same step, which gives unused memory back to the system when a task ends.

    Python workers live on between tasks, and would keep what the largest task took.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return run


@dataclass
class Slice:
    """Consecutive texts of one batch: rows ``first`` to ``last`` (exclusive) as one byte array."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return self.last - self.first

    def texts(self) -> pa.StringArray:
        """The texts as an Arrow array over the same bytes."""
        offsets = self.offsets.astype(np.int32)
        return pa.StringArray.from_buffers(len(self), pa.py_buffer(offsets), pa.py_buffer(self.data))


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into runs of whole texts of about ``size`` bytes. NULL counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Slice(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """The words of a slice. ``bounds[i]`` is the first word of text ``i``; one more entry ends it."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def byte_class(members: bytes) -> np.ndarray:
    """A table that says for each byte value whether it is one of ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the byte factor and of its inverse, for ``size`` positions."""
    inverse = pow(BYTE_FACTOR, -1, 1 << 64)
    return tuple(np.multiply.accumulate(np.full(size, factor, np.uint64)) for factor in (BYTE_FACTOR, inverse))


def split_words(part: Slice, is_word: np.ndarray) -> Words:
    """Find the maximal runs of word bytes in each text and hash each run to 64 bits."""
    data, size = part.data, len(part.data)
    inside = np.zeros(size + 2, bool)
    inside[1:-1] = is_word[data]
    edge = np.zeros(size + 1, bool)
    edge[part.offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    bounds = np.searchsorted(starts, part.offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, ends, bounds)
    power, inverse = _powers(1 << max(19, (size - 1).bit_length()))
    weighted = power[:size] * (data.astype(np.uint64) + np.uint64(1))
    weighted *= inside[1:-1]
    hashes = np.add.reduceat(weighted, starts) * inverse[starts]
    return Words(mix(hashes), starts, ends, bounds)


def lower_ascii(part: Slice) -> Slice:
    """The same texts with A-Z in lower case."""
    upper = (part.data >= 65) & (part.data <= 90)
    return Slice(part.first, part.last, part.data + upper.astype(np.uint8) * np.uint8(32), part.offsets)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every run of ``width`` consecutive words; result ``i`` starts at word ``i``."""
    count = max(0, len(hashes) - width + 1)
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total = total * np.uint64(WORD_FACTOR) + hashes[i : i + count]
    return mix(total)


def hash_ranges(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash the words from each ``first`` to its ``last`` (exclusive), whatever their number."""
    power, inverse = _powers(1 << max(19, len(hashes).bit_length()))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * power[: len(hashes)], dtype=np.uint64)))
    return mix((total[last] - total[first]) * inverse[first] + (last - first).astype(np.uint64))


def shingle_sets(words: Words, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, sorted. A shorter text has its whole word sequence as one."""
    hashed = windows(words.hashes, width)
    for first, last in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if last - first >= width:
            found = np.sort(hashed[first : last - width + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif last > first:
            # The length keeps a short sequence apart from a full shingle with the same hash state.
            yield windows(words.hashes[first:last], last - first) ^ np.uint64(last - first)
        else:
            yield np.zeros(0, np.uint64)
