"""Pack tokenized documents into as few fixed-length sequences as possible.

The plan depends only on how many pieces there are of each length, a histogram of at most one entry per
length:

1. Patterns of two to four lengths that fill a sequence exactly are enumerated from the lengths at hand.
2. Non-negative least squares fits how often to repeat each pattern so that together they use up the
   histogram, and the repeats are rounded down.
3. The residual pieces go, longest first, to the open sequences with the least room that they fit in.
   Sequences with the same room are filled in bulk, so this takes a number of steps that depends on
   the lengths, not on the documents.

The finished plan is a short table of runs ("pieces of length L number a to b go to sequences s, s+1, ...
at offset o"). Pieces of each length are numbered across all tasks, and each looks up its place.

Defined results: a NULL or empty text is a piece of only its end id; repeated rows are packed as often as
they occur; rows without id are packed too. Only the id and the text are read.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unfurl.llm import text, tokens
from unfurl.session import materialize

CAPACITY = 4096
MOST_PATTERNS = 30_000

#: Text tokenized at a time; distinct words are looked up once in each part.
PART_BYTES = 1 << 20

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, rank bigint"
IDS = ", ids array<int>"


def tokenize(docs: DataFrame, definition: str, end_id: int, capacity: int = CAPACITY, with_ids: bool = False, cached_pieces: int = tokens.CACHED_PIECES) -> DataFrame:
    """Cut each document's ids (its end id included) into pieces of at most ``capacity``.

    Only documents longer than that are cut. Columns ``task`` and ``rank`` number the pieces of each
    length within a task. Python workers remember the ids of ``cached_pieces`` words at most. If that is less than
    usual, they also forget them between tasks, which takes less memory and more time.
    """
    sent = docs.sparkSession.sparkContext.broadcast(definition)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = tokens.tokenizer(sent.value, cached_pieces), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for part in text.slices(batch.column(1), PART_BYTES):
                ids, bounds = encoder.encode(part)
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                count = -(-np.diff(bounds) // capacity)
                row = np.repeat(np.arange(len(part)), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                start = piece * capacity
                length = np.minimum(np.diff(bounds)[row] - start, capacity)
                first = bounds[:-1][row] + start
                order = np.argsort(length, kind="stable")
                ranked, sizes = np.unique(length, return_counts=True)
                rank = np.empty(len(row), np.int64)
                rank[order] = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes - seen[ranked], sizes)
                seen[ranked] += sizes
                checks = [zlib.crc32(ids[a : a + n]) for a, n in zip(first.tolist(), length.tolist(), strict=True)]
                columns = [
                    batch.column(0).slice(part.first, len(part)).take(pa.array(row)),
                    pa.array(piece, pa.int32()),
                    *(pa.array(x, pa.int64()) for x in (start, length, checks)),
                    pa.array(np.full(len(row), task), pa.int32()),
                    pa.array(rank),
                ]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(first, len(ids)), pa.int32()), pa.array(ids.astype(np.int32))))
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank", "ids"]
                yield pa.RecordBatch.from_arrays(columns, names=names[: len(columns)])
        if cached_pieces < tokens.CACHED_PIECES:
            tokens.tokenizer.cache_clear()

    columns = text.texts_of(docs)
    return columns.mapInArrow(text.tidy(pieces), PIECES + (IDS if with_ids else ""))


def patterns(histogram: np.ndarray, capacity: int, limit: int = MOST_PATTERNS) -> np.ndarray:
    """Rows of two to four lengths, longest first, that occur and add up to ``capacity``; 0 fills up."""
    present = np.flatnonzero(histogram)
    present = present[(present > 0) & (present < capacity)]
    common = present[np.argsort(-histogram[present], kind="stable")]
    found = []
    for fixed in range(3):
        # Combine every length with the most common others, and look up the one that is missing.
        others = np.zeros((1, 0), np.int64)
        for _ in range(fixed):
            most = common[: max(1, int((limit / max(1, len(present))) ** (1 / fixed)))] if len(common) else common
            others = np.concatenate([np.repeat(others, len(most), axis=0), np.tile(most, len(others))[:, None]], axis=1)
        rows = np.concatenate([np.repeat(present, len(others))[:, None], np.tile(others, (len(present), 1))], axis=1)
        rest = capacity - rows.sum(axis=1)
        fits = (rest > 0) & (rest < capacity)
        fits[fits] = histogram[rest[fits]] > 0
        rows = np.concatenate([rows[fits], rest[fits, None], np.zeros((fits.sum(), 2 - fixed), np.int64)], axis=1)
        found.append(np.unique(-np.sort(-rows, axis=1), axis=0))
    return np.concatenate(found)


def fit_repeats(rows: np.ndarray, histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """How often to repeat each pattern: least squares over the histogram, with no negative repeats.

    Accelerated projected gradient steps; the step size follows from how many patterns share a length.
    """
    width = rows.shape[1]
    used = (rows > 0).astype(float)
    share = np.bincount(rows.ravel(), used.ravel(), len(histogram))
    step = 1 / max(1.0, width * share.max(initial=0))
    repeats = ahead = np.zeros(len(rows))
    pace = 1.0
    for _ in range(steps):
        missing = np.bincount(rows.ravel(), (used * ahead[:, None]).ravel(), len(histogram)) - histogram
        following = np.maximum(0, ahead - step * (missing[rows] * used).sum(axis=1))
        next_pace = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead = following + (pace - 1) / next_pace * (following - repeats)
        repeats, pace = following, next_pace
    return repeats


def plan(histogram: np.ndarray, capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """How to fill sequences: pairs of the lengths in a sequence and the number of such sequences."""
    left = histogram.astype(np.int64).copy()
    full = int(left[capacity])
    left[capacity] = 0
    filled = [((capacity,), full)] if full else []
    rows = patterns(left, capacity)
    repeats = np.floor(fit_repeats(rows, left) + 1e-6).astype(np.int64)
    for index in np.argsort(-repeats, kind="stable"):
        if not repeats[index]:
            break
        lengths, times = np.unique(rows[index][rows[index] > 0], return_counts=True)
        count = int(min(repeats[index], (left[lengths] // times).min()))
        if count > 0:
            left[lengths] -= count * times
            filled.append((tuple(rows[index][rows[index] > 0].tolist()), count))

    open_groups: dict[int, list[tuple]] = defaultdict(list)  # by room: lengths, number of sequences
    rooms = np.zeros(capacity + 1, bool)
    for length in range(capacity - 1, 0, -1):
        pieces = int(left[length])
        while pieces:
            fitting = np.flatnonzero(rooms[length:])
            if len(fitting):
                room = length + int(fitting[0])
                lengths, count = open_groups[room].pop()
                rooms[room] = bool(open_groups[room])
                taken = min(count, pieces)
                if taken < count:
                    open_groups[room].append((lengths, count - taken))
                    rooms[room] = True
            else:
                # New sequences take as many pieces each as fit; the last piece is placed below.
                each = min(capacity // length, pieces)
                taken = pieces // each
                lengths, room = (length,) * (each - 1), capacity - length * (each - 1)
                pieces -= taken * (each - 1)
            pieces -= taken
            open_groups[room - length].append(((*lengths, length), taken))
            rooms[room - length] = True
    return filled + [group for groups in open_groups.values() for group in groups]


def _runs(filled: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """By length: rows of (number of the first piece, first sequence, offset)."""
    runs, used, sequence = defaultdict(list), defaultdict(int), 0
    for lengths, count in filled:
        offset = 0
        for length in lengths:
            runs[length].append((used[length], sequence, offset))
            used[length] += count
            offset += length
        sequence += count
    return {length: np.array(rows, np.int64) for length, rows in runs.items()}


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece its ``sequence_id`` and its ``offset`` there.

    ``pieces`` comes from :func:`tokenize` and must be stored, since its task numbers are used twice.
    Only the histogram is gathered. The number of a piece among all of its length is its rank in its
    task plus the pieces of that length in earlier tasks. Those counts go to every executor, at most one for each
    length and task, so that the pieces with their ids are not moved.
    """
    counts = pieces.groupBy("task", "length").count()
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in counts.groupBy("length").agg(F.sum("count")).collect():
        histogram[length] = count
    runs = pieces.sparkSession.sparkContext.broadcast(_runs(plan(histogram, capacity)))
    tasks_before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("task", "length", F.coalesce(F.sum("count").over(tasks_before), F.lit(0)).alias("before"))
    names = [name for name in pieces.columns if name not in ("task", "rank")]
    numbered = pieces.join(F.broadcast(earlier), ["task", "length"]).select(*names, (F.col("rank") + F.col("before")).alias("number"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            sequence, offset = np.empty_like(number), np.empty_like(number)
            for each in np.unique(length):
                rows = np.flatnonzero(length == each)
                firsts, sequences, offsets = runs.value[int(each)].T
                run = np.searchsorted(firsts, number[rows], side="right") - 1
                sequence[rows], offset[rows] = sequences[run] + number[rows] - firsts[run], offsets[run]
            columns = [*(batch.column(name) for name in names), pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "sequence_id", "offset"])

    schema = ", ".join(f"{name} {kind}" for name, kind in pieces.select(names).dtypes)
    return numbered.mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, definition: str, end_id: int, capacity: int = CAPACITY, with_ids: bool = False, cached_pieces: int = tokens.CACHED_PIECES) -> DataFrame:
    """Tokenize and pack all documents; one row per piece, with its token ids if asked for."""
    return pack(materialize(tokenize(docs, definition, end_id, capacity, with_ids, cached_pieces), "pieces"), capacity)
