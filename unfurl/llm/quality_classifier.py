"""A quality classifier: histogram gradient-boosted trees over document statistics.

Trees are grown on a bounded labelled sample, level by level, from histograms of binned features. All
trees have the same depth and are stored flat, as arrays of split features, thresholds and leaf values,
so a batch of documents walks through a tree in a few numpy steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unfurl.llm.members import unlisted
from unfurl.llm.statistics import FEATURES, labelled_sample, statistics
from unfurl.session import materialize

SAMPLE_ROWS = 20_000
THRESHOLD = 0.3


@dataclass
class Trees:
    """Flat trees: node ``i`` has its children at ``2i + 1`` and ``2i + 2``."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total = np.full(len(rows), self.base)
        inner, every = self.features.shape[1], np.arange(len(rows))
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(inner.bit_length()):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.1, ridge: float = 1.0, least_weight: float = 2.0) -> Trees:
    """Boost ``trees`` trees on log loss. With no rows or one label only, every score is that rate."""
    mean = (labels.sum() + 1) / (len(labels) + 2)
    base, width, inner = float(np.log(mean / (1 - mean))), rows.shape[1], 2**depth - 1
    model = Trees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    if len(np.unique(labels)) < 2:
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T, strict=True)], axis=1)
    cells = binned + np.arange(width) * bins
    limits = np.full((width, bins), np.inf)
    for number, edge in enumerate(edges):
        limits[number, : len(edge)] = edge
    total, grown = np.full(len(labels), base), []
    for _ in range(trees):
        guess = 1 / (1 + np.exp(-total))
        slope, curve = labels - guess, guess * (1 - guess)
        feature, threshold, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(labels), np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            place = ((node - first)[:, None] * width * bins + cells).ravel()
            sums = [np.bincount(place, np.repeat(x, width), count * width * bins).reshape(count, width, bins) for x in (slope, curve)]
            left = [np.cumsum(x, axis=2) for x in sums]
            right = [x[:, :, -1:] - x for x in left]
            gain = sum(g**2 / (h + ridge) for g, h in (left, right)) - left[0][:, :, -1:] ** 2 / (left[1][:, :, -1:] + ridge)
            gain[(left[1] < least_weight) | (right[1] < least_weight) | np.isinf(limits)] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            useful = gain.reshape(count, -1).max(axis=1) > 1e-9
            here = slice(first, first + count)
            feature[here] = best // bins
            threshold[here] = np.where(useful, limits[best // bins, best % bins], np.inf)
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        leaf = rate * np.bincount(node - inner, slope, inner + 1) / (np.bincount(node - inner, curve, inner + 1) + ridge)
        total += leaf[node - inner]
        grown.append((feature, threshold, leaf))
    return Trees(base, *(np.stack(x) for x in zip(*grown, strict=True)))


def score(measured: DataFrame, model: Trees) -> DataFrame:
    """Score documents by their statistics: ``doc_id`` and ``score``, from 0 to 1."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy() for c in FEATURES], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.probability(rows))], names=["doc_id", "score"])

    columns = measured.select("doc_id", *(F.col(c).cast("double") for c in FEATURES))
    return columns.mapInArrow(walk, "doc_id bigint, score double")


def classify(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Learn from the labelled documents and score every document.

    The model learns from at most ``sample_rows`` labelled rows, drawn by a hash of the id. NULL labels
    are not used, and a NULL or empty text is scored like any other. Without usable labels every
    document scores 0.5. Repeated rows are scored as often as they occur.
    """
    measured = materialize(statistics(docs), "statistics")
    return score(measured, fit(*labelled_sample(measured, labels, label, sample_rows)))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Drop the documents that score below ``threshold``; all columns stay as they are.

    Documents without id cannot be looked up again and stay.
    """
    bad = materialize(classify(docs, labels).where(F.col("score") < threshold).select("doc_id").distinct(), "rejected")
    return unlisted(docs, bad)
