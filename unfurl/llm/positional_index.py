"""Benchmark decontamination with a distributed positional inverted index.

:func:`build_index` stores the corpus as index segments: for a few megabytes of whole texts, every
word with the sorted list of its positions. :func:`search` cuts benchmark items into windows of
consecutive words. In each segment it starts from the positions of a window's rarest word and keeps
those that the offset-adjusted position lists of the other words confirm, rarest first. That gives
exact phrase matches and, with a slack, proximity matches (every word within ``slack`` places of
where the phrase has it).

Segments are rows, so the search needs no shuffle and a hot source, passage or group of copies
spreads as evenly as the texts do. Benchmark windows are sent to the tasks in blocks of at most
``block_windows``; any number of blocks is searched, one after the other.

Words are runs of ASCII letters and digits and all non-ASCII characters, with A-Z in lower case, and
are compared by 64-bit hashes.

Defined results: a NULL or empty text has no words and is never hit; a repeated row is reported as
often as it occurs; a NULL id is returned as such. Benchmark items without id or words are ignored,
and repeated items count once. Columns other than the id and the text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unfurl.llm import text
from unfurl.llm.members import unlisted
from unfurl.session import materialize

IS_WORD = text.byte_class(bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]))

#: Unused positions between two texts of a segment, so that no match reaches from one into the next.
GAP = 64

#: The binary columns of a segment and the numpy type of their numbers.
STORED = {"firsts": "<i4", "counts": "<i4", "terms": "<u8", "sizes": "<i4", "postings": "<i4"}

SEGMENT = "ids array<bigint>, firsts binary, counts binary, terms binary, sizes binary, postings binary"
FOUND = pa.list_(pa.struct([("text", pa.int32()), ("item", pa.int64())]))
RESULT = "doc_id bigint, n_words bigint, n_hit bigint, items array<string>, near_items array<string>"


def _words(part: text.Slice) -> text.Words:
    return text.split_words(text.lower_ascii(part), IS_WORD)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index a few megabytes of whole texts at a time."""
    for batch in batches:
        for part in text.slices(batch.column(1)):
            words = _words(part)
            counts = words.counts
            firsts = words.bounds[:-1] + np.arange(len(part)) * GAP
            positions = np.arange(len(words.hashes)) + np.repeat(np.arange(len(part)) * GAP, counts)
            order = np.argsort(words.hashes, kind="stable")
            ranked = words.hashes[order]
            first = np.flatnonzero(np.diff(ranked, prepend=~ranked[:1]))
            terms, sizes = ranked[first], np.diff(np.append(first, len(order)))
            steps = np.diff(positions[order], prepend=0)  # small numbers compress well
            ids = pa.array([batch.column(0).slice(part.first, len(part)).to_pylist()], pa.list_(pa.int64()))
            parts = zip((firsts, counts, terms, sizes, steps), STORED.values(), strict=True)
            packed = [pa.array([values.astype(kind).tobytes()], pa.binary()) for values, kind in parts]
            yield pa.RecordBatch.from_arrays([ids, *packed], names=["ids", *STORED])


def build_index(docs: DataFrame) -> DataFrame:
    """Index the texts and store the segments in the shared work folder; returns them re-read."""
    return materialize(text.texts_of(docs).mapInArrow(text.tidy(_segments), SEGMENT), "positional-index")


@dataclass
class Block:
    """Benchmark windows: the distinct terms, each window's terms (-1 pads short ones) and item."""

    terms: np.ndarray
    windows: np.ndarray
    items: np.ndarray


def benchmark_blocks(benchmark: DataFrame, width: int, block_windows: int, id_column: str = "item_id", text_column: str = "text") -> Iterator[Block]:
    """Cut benchmark items into windows of ``width`` words, in blocks of bounded size.

    An item with fewer words is one shorter window. Item ids must be integers.
    """
    items = benchmark.select(F.col(id_column).cast("bigint"), F.col(text_column)).dropna().distinct()
    hashes, filled, owners = [], [], []

    def block() -> Block:
        terms, place = np.unique(np.array(hashes, np.uint64), return_inverse=True)
        return Block(terms, np.where(filled, place, -1).reshape(-1, width), np.array(owners, np.int64))

    for item, value in items.toLocalIterator():
        for part in text.slices(pa.array([value], pa.string())):
            words = _words(part).hashes.tolist()
            for first in range(max(1, len(words) - width + 1) if words else 0):
                window = words[first : first + width]
                hashes += window + [window[0]] * (width - len(window))
                filled += [True] * len(window) + [False] * (width - len(window))
                owners.append(item)
                if len(owners) == block_windows:
                    yield block()
                    hashes, filled, owners = [], [], []
    if owners:
        yield block()


def _bits(packed: bytes, size: int) -> np.ndarray:
    """Which positions are covered; nothing is before the first search."""
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=size) if packed else np.zeros(size, np.uint8)


def _find(block: Block, terms: np.ndarray, sizes: np.ndarray, positions: np.ndarray, slack: int):
    """Windows that occur in a segment: their numbers, start positions and whether they are exact."""
    keys = (np.repeat(np.arange(len(terms)), sizes) << 32) | positions
    begins = np.concatenate(([0], np.cumsum(sizes)))
    rank = np.searchsorted(terms, block.terms)
    known = rank < len(terms)
    known[known] = terms[rank[known]] == block.terms[known]
    rank, known = np.append(rank, 0), np.append(known, True)  # the last entry stands for padding
    alive = np.flatnonzero(known[block.windows].all(axis=1))
    ranks = rank[block.windows[alive]]
    frequency = np.where(block.windows[alive] >= 0, np.append(sizes, 0)[ranks], np.iinfo(np.int64).max)
    rarest = np.argsort(frequency, axis=1, kind="stable")
    row = np.arange(len(alive))
    anchor = rarest[:, 0]
    count = frequency[row, anchor] if len(alive) else np.zeros(0, np.int64)
    window = np.repeat(row, count)
    posting = np.repeat(begins[ranks[row, anchor]] - np.cumsum(count) + count, count) + np.arange(count.sum())
    start = positions[posting] - anchor[window]
    exact = np.ones(len(window), bool)
    for level in range(1, block.windows.shape[1]):
        place = rarest[window, level]
        padded = block.windows[alive[window], place] < 0
        base = ranks[window, place].astype(np.int64) << 32
        wanted = base + np.maximum(start + place, 0)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        exact &= padded | ((keys[at] == wanted) & (start + place >= 0))
        near = exact
        if slack:
            lowest = np.minimum(np.searchsorted(keys, np.maximum(wanted - slack, base)), len(keys) - 1)
            near = padded | ((keys[lowest] <= wanted + slack) & (keys[lowest] >= base))
        window, start, exact = window[near], start[near], exact[near]
    return alive[window], start, exact


def _pairs(texts: np.ndarray, items: np.ndarray) -> pa.Array:
    found = np.unique(np.stack([texts, items], axis=1), axis=0) if len(texts) else np.zeros((0, 2), np.int64)
    rows = pa.StructArray.from_arrays([pa.array(found[:, 0], pa.int32()), pa.array(found[:, 1], pa.int64())], names=["text", "item"])
    return pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)


def _unsearched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to segments what a search has found so far: nothing."""
    for batch in batches:
        nothing = pa.array([[]] * len(batch), FOUND)
        found = {"covered": pa.array([b""] * len(batch), pa.binary()), "phrases": nothing, "near": nothing}
        yield pa.RecordBatch.from_arrays([*batch.columns, *found.values()], names=[*batch.schema.names, *found])


def _search_block(sent: Broadcast[Block], slack: int) -> text.Step:
    """Add the windows of one block to what earlier blocks found in each segment."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                firsts, counts, terms, sizes, steps = (np.frombuffer(row.column(c)[0].as_py(), kind) for c, kind in STORED.items())
                positions = np.cumsum(steps, dtype=np.int64)
                covered = _bits(row.column("covered")[0].as_py(), int(firsts[-1] + counts[-1]))
                found = [np.zeros((0, 2), np.int64)] * 2
                if len(terms):
                    window, start, exact = _find(sent.value, terms, sizes, positions, slack)
                    length = (sent.value.windows[window] >= 0).sum(axis=1)
                    edges = np.bincount(start[exact], minlength=len(covered) + 1)[: len(covered) + 1] - np.bincount((start + length)[exact], minlength=len(covered) + 1)
                    covered = covered | (np.cumsum(edges[:-1]) > 0)
                    place = np.searchsorted(firsts, np.maximum(start, 0), side="right") - 1
                    found = [np.stack([place[kind], sent.value.items[window[kind]]], axis=1) for kind in (exact, ~exact)]
                for name, new in zip(("phrases", "near"), found, strict=True):
                    old = row.column(name).flatten()
                    old = np.stack([old.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1)], axis=1)
                    both = np.concatenate([old, new])
                    row = row.set_column(row.schema.get_field_index(name), name, _pairs(both[:, 0], both[:, 1]))
                yield row.set_column(row.schema.get_field_index("covered"), "covered", pa.array([np.packbits(covered).tobytes()], pa.binary()))

    return search


def _per_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn each searched segment into one row per text."""
    for batch in batches:
        for row in batch.select(["ids", "firsts", "counts", "covered", "phrases", "near"]).to_pylist():
            firsts, counts = (np.frombuffer(row[c], "<i4").astype(np.int64) for c in ("firsts", "counts"))
            covered = _bits(row["covered"], int(firsts[-1] + counts[-1]))
            total = np.concatenate(([0], np.cumsum(covered, dtype=np.int64)))
            items: list[list[list[str]]] = []
            phrases = {(x["text"], x["item"]) for x in row["phrases"]}
            for found in (phrases, {(x["text"], x["item"]) for x in row["near"]} - phrases):
                lists: list[list[str]] = [[] for _ in row["ids"]]
                for i, item in found:
                    lists[i].append(str(item))
                items.append([sorted(x) for x in lists])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["ids"], pa.int64()), pa.array(counts), pa.array(total[firsts + counts] - total[firsts]), *(pa.array(x, pa.list_(pa.string())) for x in items)],
                names=["doc_id", "n_words", "n_hit", "items", "near_items"],
            )


def _search(rows: DataFrame, steps: list[text.Step], benchmark: DataFrame, width: int, slack: int, block_windows: int) -> DataFrame:
    """Search the segments that ``steps`` make of the rows, block after block, in one pass over the rows."""
    if not 0 <= slack < GAP - width:
        raise ValueError(f"slack must lie between 0 and {GAP - width - 1}")
    context = rows.sparkSession.sparkContext
    blocks = [_search_block(context.broadcast(block), slack) for block in benchmark_blocks(benchmark, width, block_windows)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in (*steps, _unsearched, *blocks, _per_text):
            batches = step(batches)
        yield from batches

    return rows.mapInArrow(text.tidy(run), RESULT)


def search(index: DataFrame, benchmark: DataFrame, width: int = 10, slack: int = 0, block_windows: int = 200_000) -> DataFrame:
    """Find the benchmark items in every indexed text; one row per text.

    ``n_hit`` counts the words inside phrase matches, ``items`` lists the item ids (as text, sorted)
    with a phrase match and ``near_items`` those with proximity matches only.
    """
    return _search(index, [], benchmark, width, slack, block_windows)


def search_once(docs: DataFrame, benchmark: DataFrame, width: int = 10, slack: int = 0, block_windows: int = 200_000) -> DataFrame:
    """The same as :func:`search` on a new index of the texts, whose segments are searched as they are built and not stored."""
    return _search(text.texts_of(docs), [_segments], benchmark, width, slack, block_windows)


def decontaminate(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Drop the documents that hold a benchmark phrase; all other rows stay as they are."""
    hits = materialize(search_once(docs, benchmark, width).where("n_hit > 0").select("doc_id"), "contaminated")
    return unlisted(docs, hits)
