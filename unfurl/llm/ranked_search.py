"""Rank documents for many queries by their words, with bit-sliced Bloom signatures to skip most texts.

:func:`build_index` gives each document a Bloom signature of its terms. Signatures of documents with about as many
terms are stored side by side and bit-sliced: one bitmap over the documents for each signature bit. The documents that
may hold a term are then the AND of a few bitmaps. That may be too many, never too few. A term that occurs twice, four
times and so on is also stored under keys of its own, so signatures bound its number of occurrences as well.

:func:`search` weighs the bitmaps of a query's terms and adds them up, which gives every document a score that it
cannot exceed. It works in three steps:

1. the documents with the highest bounds are scored exactly. The last score among the best ``size`` of them is the
   query's threshold: the final list holds nothing below it;
2. documents whose bound is below the threshold for every query are ruled out;
3. the texts of all others are scored exactly.

Queries are sent to the tasks in blocks of at most ``BLOCK_TERMS`` terms, and any number of blocks is searched. Tasks
return their own ``size`` best documents of each query, however many score alike.

A term is a run of ASCII letters and digits and all non-ASCII characters, with A-Z in lower case. Terms are compared by
64-bit hashes. The score is an integer form of BM25 (:func:`weight`, :func:`gain`).

Defined results: NULL and empty texts have no terms and are neither found nor counted; repeated rows are documents of
their own; documents without id are left out. Queries without id or terms find nothing, and queries that share an id
are one query with the terms of all. Documents with equal scores come in the order of their ids. Other columns are not
read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unfurl.llm import text
from unfurl.llm.members import maybe_listed
from unfurl.llm.positional_index import IS_WORD
from unfurl.session import materialize

#: Numbers of occurrences that have keys of their own in a signature.
LEVELS = (1, 2, 4, 8, 16)
#: Bits that a key sets, and the least bits of a signature for each of its keys.
HASHES, KEY_BITS = 3, 8

SLICE_BYTES = 4 << 20
BLOCK_TERMS = 50_000
SCORED_AT_ONCE = 64

STORED = {"lengths": "<i4", "most": "<i4", "slices": "u1", "terms": "<u8", "holders": "<i4"}
INDEX = "ids array<bigint>, width int, words bigint, lengths binary, most binary, slices binary, terms binary, holders binary"
SCORED = "query int, doc_id bigint, score bigint"


def weight(documents: int, holders: int) -> int:
    """How much a term counts that ``holders`` of all documents have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


def gain(occurrences: np.ndarray, lengths: np.ndarray, documents: int, words: int) -> np.ndarray:
    """What occurrences of a term add to a document of some length, before weighing."""
    measure = 50 + (50 * lengths.astype(np.int64) * documents) // words
    return (1_000_000_000 * occurrences) // (1000 * occurrences + 20 * measure)


def _bits(terms: np.ndarray, level: int, width: int) -> np.ndarray:
    """The signature bits of terms at a level: one row for each of the ``HASHES``."""
    keys = text.mix(terms + np.uint64(level))
    first, step = keys >> np.uint64(32), (keys & np.uint64(0xFFFFFFFF)) | np.uint64(1)
    return np.stack([(first + np.uint64(i) * step) % np.uint64(width) for i in range(HASHES)]).astype(np.int64)


def _counted(part: text.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text; then the text, term and occurrences of each distinct pair."""
    words = text.split_words(text.lower_ascii(part), IS_WORD)
    owner = np.repeat(np.arange(len(part)), words.counts)
    order = np.lexsort((words.hashes, owner))
    owner, terms = owner[order], words.hashes[order]
    new = np.ones(len(terms), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (terms[1:] != terms[:-1])
    first = np.flatnonzero(new)
    return words.counts, owner[first], terms[first], np.diff(np.append(first, len(terms)))


def _signed(part: text.Slice, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The index rows of a slice, one for each class of signature widths."""
    lengths, owner, terms, occurrences = _counted(part)
    keys = sum(np.bincount(owner[occurrences >= level], minlength=len(part)) for level in LEVELS)
    classes = np.ceil(np.log2(np.maximum(keys, 1))).astype(np.int64)
    most = np.zeros(len(part), np.int64)
    np.maximum.at(most, owner, occurrences)
    known, holders = np.unique(terms, return_counts=True)
    for size in np.unique(classes[lengths > 0]):
        members = np.flatnonzero((classes == size) & (lengths > 0))
        place = np.full(len(part), -1)
        place[members] = np.arange(len(members))
        width = KEY_BITS << int(size)
        grid = np.zeros((width, len(members)), bool)
        for level in LEVELS:
            rows = (place[owner] >= 0) & (occurrences >= level)
            grid[_bits(terms[rows], level, width), place[owner[rows]]] = True
        packed = (lengths[members], most[members], np.packbits(grid, axis=1), known, holders)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([ids[members]], pa.list_(pa.int64())),
                pa.array([width], pa.int32()),
                pa.array([int(lengths[members].sum())], pa.int64()),
                *(pa.array([x.astype(kind).tobytes()], pa.binary()) for x, kind in zip(packed, STORED.values(), strict=True)),
            ],
            names=["ids", "width", "words", *STORED],
        )
        known, holders = known[:0], holders[:0]  # stored once a slice


def build_index(docs: DataFrame) -> DataFrame:
    """Sign all texts and store the index in the shared work folder; returns it re-read."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch.column(1), SLICE_BYTES):
                yield from _signed(part, batch.column(0).slice(part.first, len(part)).to_numpy())

    return materialize(text.texts_of(docs).where("doc_id IS NOT NULL").mapInArrow(sign, INDEX), "signatures")


@dataclass
class Queries:
    """A block of queries: the distinct terms, and each query's terms one after the other."""

    ids: list[int]
    terms: np.ndarray
    members: np.ndarray
    starts: np.ndarray
    weights: np.ndarray | None = None
    documents: int = 0
    words: int = 0

    def totals(self, gains: np.ndarray) -> np.ndarray:
        """Weighted sums over each query's terms (rows: queries) from gains by term and document.

        Sums stay far below 2**53, so floating point keeps them exact.
        """
        sums = [np.zeros((len(self.ids), 0))]
        for first in range(0, gains.shape[1], SCORED_AT_ONCE):
            part = gains[:, first : first + SCORED_AT_ONCE] * self.weights[:, None]
            sums.append(np.add.reduceat(part[self.members], self.starts, axis=0))
        return np.concatenate(sums, axis=1).astype(np.int64)


def query_blocks(queries: DataFrame, id_column: str, text_column: str, most_terms: int = BLOCK_TERMS) -> Iterator[Queries]:
    """Cut queries into terms, in blocks of bounded size. A longer query is a block of its own."""
    rows = queries.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text")).dropna()
    ids, found, size = [], [], 0

    def block() -> Queries:
        terms, members = np.unique(np.concatenate(found), return_inverse=True)
        return Queries(ids, terms, members, np.cumsum([0, *map(len, found[:-1])]))

    for query, value in rows.groupBy("id").agg(F.array_join(F.collect_set("text"), "\n")).toLocalIterator():
        (part,) = text.slices(pa.array([value], pa.string()))
        terms = np.unique(text.split_words(text.lower_ascii(part), IS_WORD).hashes)
        if not len(terms):
            continue
        if ids and size + len(terms) > most_terms:
            yield block()
            ids, found, size = [], [], 0
        ids.append(query)
        found.append(terms)
        size += len(terms)
    if ids:
        yield block()


def _weigh(index: DataFrame, block: Queries) -> Queries:
    """The block with the weights of its terms over the whole corpus."""
    sent = index.sparkSession.sparkContext.broadcast(block.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(sent.value), np.int64)
        for batch in batches:
            for terms, holders in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                terms, holders = np.frombuffer(terms, "<u8"), np.frombuffer(holders, "<i4")
                if len(terms):
                    at = np.minimum(np.searchsorted(terms, sent.value), len(terms) - 1)
                    total += np.where(terms[at] == sent.value, holders[at], 0)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["term", "n"])

    documents, words = index.agg(F.sum(F.size("ids").cast("bigint")), F.sum("words")).first()
    holders = np.zeros(len(block.terms), np.int64)
    for term, n in index.select("terms", "holders").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect():
        holders[term] = n
    weights = np.array([weight(documents or 0, int(n)) if n else 0 for n in holders], float)
    return Queries(block.ids, block.terms, block.members, block.starts, weights, documents or 0, words or 0)


class _Best:
    """The best documents of each query so far. Equal scores go by id."""

    def __init__(self, queries: int, size: int):
        self.size, self.rows, self.count = size, [np.zeros((3, 0), np.int64)], 0
        self.least = np.ones(queries, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        query, place = np.nonzero(scores >= self.least[:, None])
        self.rows.append(np.stack([query, ids[place], scores[query, place]]))
        self.count += len(query)
        if self.count > 4 * self.size * len(self.least):
            self.trim()

    def trim(self) -> np.ndarray:
        rows = np.concatenate(self.rows, axis=1)
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        first = np.searchsorted(rows[0], np.arange(len(self.least)))
        rank = np.arange(rows.shape[1]) - first[rows[0]]
        last = rows[:, rank == self.size - 1]
        self.least[last[0]] = last[2]
        rows = rows[:, rank < self.size]
        self.rows, self.count = [rows], rows.shape[1]
        return rows

    def batch(self) -> pa.RecordBatch:
        query, ids, scores = self.trim()
        return pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(ids), pa.array(scores)], names=["query", "doc_id", "score"])


def _bounds(row: dict, block: Queries) -> np.ndarray:
    """The highest scores that the documents of an index row can have (rows: queries)."""
    lengths, most, slices = (np.frombuffer(row[name], STORED[name]) for name in ("lengths", "most", "slices"))
    slices = slices.reshape(row["width"], -1)
    level = np.zeros((len(block.terms), len(lengths)), np.int8)
    present = np.arange(len(block.terms))
    held = np.uint8(255)
    for number in LEVELS:
        bits = _bits(block.terms[present], number, row["width"])
        held = np.bitwise_and.reduce(slices[bits], axis=0) & held
        some = held.any(axis=1)
        present, held = present[some], held[some]
        level[present] += np.unpackbits(held, axis=1, count=len(lengths)).astype(np.int8)
    highest = [np.minimum(most, number - 1) for number in LEVELS[1:]] + [most]
    gains = np.stack([np.zeros(len(lengths)), *(gain(n.astype(np.int64), lengths, block.documents, block.words) for n in highest)])
    return block.totals(gains[level, np.arange(len(lengths))])


def _best_bounds(index: DataFrame, block: Queries, size: int) -> DataFrame:
    """Each task's ``size`` documents with the highest bounds for each query."""
    sent = index.sparkSession.sparkContext.broadcast(block)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(sent.value.ids), size)
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                best.add(_bounds(row, sent.value), np.array(row["ids"], np.int64))
        yield best.batch()

    return index.drop("terms", "holders").mapInArrow(work, SCORED)


def _not_excluded(index: DataFrame, block: Queries, thresholds: np.ndarray) -> DataFrame:
    """The documents that may reach the threshold of some query."""
    sent = index.sparkSession.sparkContext.broadcast((block, thresholds))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, thresholds = sent.value
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                reached = (_bounds(row, block) >= thresholds[:, None]).any(axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(np.array(row["ids"], np.int64)[reached])], names=["doc_id"])

    return index.drop("terms", "holders").mapInArrow(work, "doc_id bigint")


def _scored(docs: DataFrame, block: Queries, size: int) -> DataFrame:
    """Score whole texts exactly; each task's ``size`` best documents of each query."""
    sent = docs.sparkSession.sparkContext.broadcast(block)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = sent.value
        best = _Best(len(block.ids), size)
        for batch in batches:
            for part in text.slices(batch.column(1)):
                lengths, owner, terms, occurrences = _counted(part)
                at = np.minimum(np.searchsorted(block.terms, terms), len(block.terms) - 1)
                hit = block.terms[at] == terms
                gains = np.zeros((len(block.terms), len(part)))
                gains[at[hit], owner[hit]] = gain(occurrences[hit], lengths[owner[hit]], block.documents, block.words)
                best.add(block.totals(gains), batch.column(0).slice(part.first, len(part)).to_numpy())
        yield best.batch()

    return text.texts_of(docs).where("doc_id IS NOT NULL").mapInArrow(work, SCORED)


def _ranked(scored: DataFrame, size: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def _search_block(index: DataFrame, docs: DataFrame, block: Queries, size: int) -> DataFrame:
    block = _weigh(index, block)
    likely = materialize(_ranked(_best_bounds(index, block, size), size).select("doc_id").distinct(), "likely-documents")
    found = _ranked(_scored(maybe_listed(docs, likely), block, size), size).where(F.col("rank") == size)
    thresholds = np.ones(len(block.ids), np.int64)
    for query, score in found.select("query", "score").collect():
        thresholds[query] = score
    possible = materialize(_not_excluded(index, block, thresholds), "possible-documents")
    ids = F.array(*map(F.lit, block.ids))
    ranked = _ranked(_scored(maybe_listed(docs, possible), block, size), size)
    return materialize(ranked.select(ids[F.col("query")].cast("bigint").alias("query_id"), "rank", "doc_id", "score"), "ranked-documents")


def search(index: DataFrame, docs: DataFrame, queries: DataFrame, size: int = 50, id_column: str = "id", text_column: str = "text", most_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``size`` best documents of each query: ``query_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``index`` was built from ``docs``. Documents that hold none of a query's terms are not listed.
    """
    found = [_search_block(index, docs, block, size) for block in query_blocks(queries, id_column, text_column, most_terms)]
    if not found:
        return index.sparkSession.createDataFrame([], "query_id bigint, rank int, doc_id bigint, score bigint")
    return reduce(DataFrame.union, found)
