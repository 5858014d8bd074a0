"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is the set of its distinct runs of five words. Each set gets ``TREES`` independent MinHash
signatures of ``DEPTH`` values, and documents with equal sets count as one.

1. A few trees sort the documents by signature. Neighbours there share the longest prefixes. Each document is
   compared with the nearest neighbour that looks alike, which joins most groups (:func:`nearest`).
2. How deep a prefix must be shared adapts to the region. Where step 1 has joined all documents of a region, it ends
   there. In other regions, all documents that share the first ``LEAST_DEPTH`` values of any tree meet. Two documents
   with a similarity of 0.85 share no region once in five million times.
3. A few bits of every signature value travel with each row and tell which groups of a region look alike. Only as many
   links as join them are put out, never all pairs. The groups that hang together by such links form a crowd
   (:func:`crowds`).
4. The texts of a crowd meet once. Documents of different groups are compared by their whole shingle sets, and again
   only links that join groups are put out (:func:`settled`).

Large regions and crowds are dealt out in blocks of bounded size. Rows of the most common group stay in their block
and the others visit all blocks, so every two rows of different groups meet and no task holds them all. A crowd of
half-alike documents that no link joins costs comparisons that grow with its square, but no output.

Defined results: texts without words (NULL, empty, white space) are linked with nothing; texts with
fewer than five words are compared as whole sequences; documents without id are kept and linked with
nothing; rows that share an id count as one document. Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unfurl.llm import text
from unfurl.llm.components import connected_components
from unfurl.llm.members import listed, maybe_listed, unlisted, with_matches
from unfurl.session import materialize

SHINGLE_WORDS = 5
PERCENT = 85

TREES, DEPTH = 12, 10
LEAST_DEPTH = 2
NEIGHBOURS = 8
FIRST_TREES = 3
BLOCK_ROWS = 4096
BLOCK_SHINGLES = 2_000_000

IS_WORD = ~text.byte_class(text.WHITESPACE)
SETS = "doc_id bigint, n_shingles bigint, class binary, signature binary, bits binary"
ORDERED = "place binary, bits binary, doc_id bigint, label bigint"
PLACED = "region bigint, bits binary, doc_id bigint, label bigint"
PAIRS = "a bigint, b bigint"


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    for part in text.slices(column):
        yield from text.shingle_sets(text.split_words(text.lower_ascii(part), IS_WORD), SHINGLE_WORDS)


def _minhash(shingles: np.ndarray, factors: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """The smallest hash of a set under each hash function, scrambled to 16 bits."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
    for first in range(0, len(values), 2048):
        np.minimum(lowest, (values[first : first + 2048, None] * factors + terms).min(axis=0), out=lowest)
    return ((lowest * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.uint16)


def signatures(docs: DataFrame) -> DataFrame:
    """Per document: the size of its shingle set, a digest that equal sets share, and its signature."""
    draw = np.random.default_rng(11)
    factors = draw.integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint32) | np.uint32(1)
    terms = draw.integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint32)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, classes, signed = [], [], []
            for shingles in _sets(batch.column(1)):
                sizes.append(len(shingles))
                classes.append(hashlib.blake2b(shingles, digest_size=16).digest() if len(shingles) else None)
                signed.append(_minhash(shingles, factors, terms).tobytes() if len(shingles) else None)
            bits = [_bits(np.frombuffer(value, np.uint16)) if value else None for value in signed]
            columns = [pa.array(sizes, pa.int64()), *(pa.array(values, pa.binary()) for values in (classes, signed, bits))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_shingles", "class", "signature", "bits"])

    return text.texts_of(docs).mapInArrow(text.tidy(sign), SETS)


def _fixed(values: np.ndarray) -> pa.Array:
    """Rows of a byte matrix as binary values."""
    size = values.shape[1]
    offsets = np.arange(0, (len(values) + 1) * size, size, dtype=np.int32)
    return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    """Binary values of equal length as rows of numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _bits(values: np.ndarray) -> bytes:
    """Two bits of every value of a signature, packed into whole 64-bit words."""
    pairs = np.unpackbits((values & np.uint16(3)).astype(np.uint8)[:, None], axis=1)[:, 6:]
    packed = np.packbits(pairs)
    return np.pad(packed, (0, -len(packed) % 8)).tobytes()


def _unlike(bits: np.ndarray, other: np.ndarray) -> np.ndarray:
    """In how many signature values two rows of bits differ."""
    unlike = bits ^ other
    unlike = (unlike | (unlike >> np.uint64(1))) & np.uint64(0x5555555555555555)
    return np.bitwise_count(unlike).sum(axis=-1, dtype=np.int64)


def _most_unlike(percent: int) -> float:
    """The most differing values that documents of a similarity may show, five deviations from the mean."""
    size = TREES * DEPTH
    expected = percent / 100 + (1 - percent / 100) / 4  # unlike values agree in two bits one time in four
    return size * (1 - expected) + 5 * (size * expected * (1 - expected)) ** 0.5


def _orders(trees: int):
    """Write each document once per tree, with its sort position and two bits of every value."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            values = _matrix(batch.column("signature"), "<u2")
            for tree in range(trees):
                place = values[:, tree * DEPTH : (tree + 1) * DEPTH].astype(">u2").view(np.uint8)
                place = np.concatenate([np.full((len(values), 1), tree, np.uint8), place], axis=1)
                yield pa.RecordBatch.from_arrays([_fixed(place), batch.column("bits"), batch.column("doc_id"), batch.column("label")], names=["place", "bits", "doc_id", "label"])

    return spread


def _neighbours(percent: int):
    """Link each row of a sorted partition with the nearest row after it that looks alike."""
    most = _most_unlike(percent)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            if not len(batch):
                continue
            prefix = _matrix(batch.column("place"), "u1")[:, : 1 + 2 * LEAST_DEPTH]
            rows = [prefix, _matrix(batch.column("bits"), "<u8"), batch.column("doc_id").to_numpy(), batch.column("label").to_numpy()]
            known = 0 if tail is None else len(tail[0])
            rows = rows if tail is None else [np.concatenate(x) for x in zip(tail, rows, strict=True)]
            prefix, bits, ids, labels = rows
            open_rows = np.ones(len(ids), bool)
            found = [np.zeros((0, 2), np.int64)]
            for step in range(1, min(NEIGHBOURS, len(ids) - 1) + 1):
                a = np.arange(max(0, known - step), len(ids) - step)
                a = a[open_rows[a] & (labels[a] != labels[a + step]) & (prefix[a] == prefix[a + step]).all(axis=1)]
                a = a[_unlike(bits[a], bits[a + step]) <= most]
                open_rows[a] = False
                found.append(np.stack([ids[a], ids[a + step]], axis=1))
            tail = [x[-NEIGHBOURS:] for x in rows]
            pairs = np.sort(np.concatenate(found), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return compare


def nearest(signed: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents that are neighbours in one of the first trees and look alike.

    Orders are cut into tasks by ranges of the sort position and the id, so a crowded region spreads
    over many tasks.
    """
    placed = signed.mapInArrow(_orders(FIRST_TREES), ORDERED).repartitionByRange("place", "doc_id")
    return placed.sortWithinPartitions("place", "doc_id").mapInArrow(_neighbours(percent), PAIRS).distinct()


def _regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write each document once per tree, with its region."""
    for batch in batches:
        if not len(batch):
            continue
        values = _matrix(batch.column("signature"), "<u2")
        for tree in range(TREES):
            region = np.full(len(values), tree, np.int64)
            for value in values[:, tree * DEPTH : tree * DEPTH + LEAST_DEPTH].T:
                region = (region << 16) | value
            yield pa.RecordBatch.from_arrays([pa.array(region), batch.column("bits"), batch.column("doc_id"), batch.column("label")], names=["region", "bits", "doc_id", "label"])


class _Sets:
    """Shingle sets side by side, to be compared with one set at a time."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(x) for x in sets], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.known, self.codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.marked = np.zeros(len(self.known), bool)

    def alike(self, shingles: np.ndarray, rows: np.ndarray, percent: int) -> np.ndarray:
        """Which of the rows are similar enough to a set."""
        sizes = self.sizes[rows]
        rows = rows[100 * np.minimum(sizes, len(shingles)) >= percent * np.maximum(sizes, len(shingles))]
        if not len(rows):
            return rows
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        at = at[self.known[at] == shingles]
        self.marked[at] = True
        sizes = self.sizes[rows]
        first = np.cumsum(sizes) - sizes
        places = np.repeat(self.starts[rows] - first, sizes) + np.arange(sizes.sum())
        shared = np.add.reduceat(self.marked[self.codes[places]], first, dtype=np.int64)
        self.marked[at] = False
        return rows[100 * shared >= percent * (len(shingles) + sizes - shared)]


class _Cell:
    """The rows of a block, and which groups (labels) have been joined so far."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, bits: np.ndarray, sets: list[np.ndarray] | None, percent: int):
        _, group, sizes = np.unique(labels, return_inverse=True, return_counts=True)
        order = np.argsort(sizes[group], kind="stable")  # small groups first, so that few rows meet many
        self.ids, self.root, self.bits = ids[order], labels[order], bits[order]
        self.own = [sets[i] for i in order] if sets else None
        self.sets = _Sets(self.own) if sets else None
        self.percent, self.most = percent, _most_unlike(percent)
        self.joined: dict[int, int] = {}

    def links(self) -> Iterator[tuple[int, int]]:
        """Links that join all groups of the block that are alike."""
        for row in range(len(self.ids) - 1):
            rest = np.flatnonzero(self.root[row + 1 :] != self.root[row]) + row + 1
            if not len(rest):
                return  # all remaining rows are in one group
            yield from self._join(int(self.ids[row]), int(self.root[row]), self.bits[row], self.own and self.own[row], rest)

    def visit(self, doc_id: int, label: int, bits: np.ndarray, shingles: np.ndarray | None) -> Iterator[tuple[int, int]]:
        """Links that join a visiting row with the groups of the block."""
        while label in self.joined:
            label = self.joined[label]
        yield from self._join(doc_id, label, bits, shingles, np.flatnonzero(self.root != label))

    def _join(self, doc_id: int, label: int, bits: np.ndarray, shingles: np.ndarray | None, rows: np.ndarray) -> Iterator[tuple[int, int]]:
        rows = rows[_unlike(self.bits[rows], bits) <= self.most]
        if self.sets and len(rows):
            rows = self.sets.alike(shingles, rows, self.percent)
        if len(rows):
            for other, first in zip(*np.unique(self.root[rows], return_index=True), strict=True):
                yield doc_id, int(self.ids[rows[first]])
                self.joined[int(other)] = label
                self.root[self.root == other] = label


def _meet(percent: int):
    """Join the groups in each block; rows come sorted by cell, the block's own rows before visitors."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            if len(batch):
                cells, guests = batch.column("cell").to_numpy(), batch.column("guest").to_numpy(zero_copy_only=False)
                sets = list(_sets(batch.column("text"))) if "text" in batch.schema.names else None
                rows = [batch.column("doc_id").to_numpy(), batch.column("label").to_numpy(), _matrix(batch.column("bits"), "<u8")]
                edges = [0, *(np.flatnonzero((cells[1:] != cells[:-1]) | (guests[1:] != guests[:-1])) + 1).tolist(), len(cells)]
                for first, last in zip(edges[:-1], edges[1:], strict=True):
                    yield cells[first], guests[first], [x[first:last] for x in rows], sets and sets[first:last]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        at, block, parts, sets = None, None, [], []

        def settle() -> Iterator[tuple[int, int]]:
            nonlocal block, parts, sets
            if parts:
                block = _Cell(*(np.concatenate(x) for x in zip(*parts, strict=True)), sets, percent)
                parts, sets = [], []
                yield from block.links()

        for cell, guest, rows, shingles in runs(batches):
            if cell != at or guest:
                yield from settle()
            if cell != at:
                at, block = cell, None if guest else block
            if not guest:
                parts.append(rows)
                sets += shingles or []
            elif block is not None:
                for i, row in enumerate(zip(*rows, strict=True)):
                    yield from block.visit(int(row[0]), int(row[1]), row[2], shingles and shingles[i])
        yield from settle()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = links(batches)
        while some := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*some, strict=True)], names=["a", "b"])

    return meet


def _blocks(rows: DataFrame, region: str, size: Column, most: int) -> DataFrame:
    """Deal out the rows of each region that holds several labels to blocks of about ``most`` in size.

    Rows of the region's most common label stay in one block. All others also visit the other blocks.
    """
    sizes = rows.groupBy(region, "label").agg(F.sum(size).alias("n"))
    sizes = sizes.groupBy(region).agg(F.sum("n").alias("n"), F.max_by("label", F.struct("n", "label")).alias("main"), F.count("*").alias("labels"))
    sizes = materialize(sizes.where("labels > 1").drop("labels"), "region-sizes")
    blocks = F.ceil(F.col("n") / most)
    home = F.pmod(F.xxhash64("doc_id"), blocks)
    visits = F.when(F.col("label") == F.col("main"), F.array(home)).otherwise(F.sequence(F.lit(0).cast("bigint"), blocks - 1))
    dealt = maybe_listed(rows, sizes.select(region), region).join(sizes, region).select(region, "bits", "doc_id", "label", home.alias("home"), F.explode(visits).alias("block"))
    return dealt.select(F.xxhash64(region, "block").alias("cell"), (F.col("block") != F.col("home")).alias("guest"), "bits", "doc_id", "label")


def _met(cells: DataFrame, percent: int) -> DataFrame:
    return cells.repartition("cell").sortWithinPartitions("cell", "guest").mapInArrow(text.tidy(_meet(percent)), PAIRS)


def crowds(labelled: DataFrame, percent: int) -> DataFrame:
    """Labels of different groups that may hold near duplicates of each other: ``label`` and ``crowd``."""
    placed = materialize(labelled.mapInArrow(_regions, PLACED), "regions")
    alike = _met(_blocks(placed, "region", F.lit(1), BLOCK_ROWS), percent)
    label = labelled.select("doc_id", "label")
    pairs = alike.join(label.toDF("a", "label_a"), "a").join(label.toDF("b", "label_b"), "b").select("label_a", "label_b").distinct()
    groups = connected_components(pairs)
    return groups.union(groups.select("root", "root").distinct()).toDF("label", "crowd")


def settled(labelled: DataFrame, crowd: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links that join the groups of each crowd that hold near duplicates of each other, found on whole texts."""
    members = materialize(labelled.join(crowd, "label").select("crowd", "doc_id", "label", "bits", "n_shingles"), "crowds")
    cells = _blocks(members, "crowd", F.col("n_shingles"), BLOCK_SHINGLES)
    texts = listed(docs.select(F.col("doc_id").cast("bigint"), "text"), members.select("doc_id")).dropDuplicates(["doc_id"])
    return materialize(_met(text.small_batches(cells.join(texts, "doc_id")), percent), "links")


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [
                100 * (shared := len(np.intersect1d(one, other, assume_unique=True))) >= percent * (len(one) + len(other) - shared)
                for one, other in zip(_sets(batch.column("text_a")), _sets(batch.column("text_b")), strict=True)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return confirm


def confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""
    pairs = materialize(pairs, "candidates")
    wanted = materialize(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "candidate-ids")
    texts = listed(docs.select(F.col("doc_id").cast("bigint"), "text"), wanted)
    texts = materialize(texts.dropDuplicates(["doc_id"]), "candidate-texts")
    first = texts.toDF("a", "text_a")
    second = texts.toDF("b", "text_b")
    return materialize(pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInArrow(text.tidy(_confirm(percent)), "a bigint, b bigint"), "links")


def _first_of_class(sets: DataFrame, classes: DataFrame) -> DataFrame:
    """The signatures of one document of each class. Ids are compared, and few signatures are moved for it."""
    known = sets.where("doc_id IS NOT NULL AND class IS NOT NULL")
    copies = known.select("doc_id").distinct().join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_anti")
    return unlisted(known, materialize(copies, "copies")).drop("class")


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` hundredths or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable over links) and ``kept``
    (true for one document of each group).
    """
    sets = materialize(signatures(docs), "signatures")
    classes = materialize(sets.where("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("first")).where("first IS NOT NULL"), "classes")
    signed = _first_of_class(sets, classes)
    links = confirmed(nearest(signed.withColumn("label", F.col("doc_id")), percent), docs, percent)
    groups = connected_components(links)
    labelled = with_matches(signed, groups.toDF("node", "label")).withColumn("label", F.coalesce("label", "doc_id"))
    labelled = materialize(labelled, "labelled")
    more = settled(labelled, crowds(labelled, percent), docs, percent)
    groups = connected_components(groups.toDF("a", "b").union(more))
    grouped = sets.select("doc_id", "n_shingles", "class").join(classes, "class", "left").join(groups.toDF("first", "root"), "first", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "first", "doc_id"))
    found = grouped.select("doc_id", "n_shingles", component.alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def deduplicate(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Keep one document of each group of near duplicates; all columns stay as they are."""
    dropped = materialize(near_duplicates(docs, percent).where("NOT kept").select("doc_id").distinct(), "duplicates")
    return unlisted(docs, dropped)
