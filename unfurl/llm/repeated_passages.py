"""Remove passages that repeat across documents, by sliding spans of sentences.

A span starts at each sentence and takes the fewest consecutive sentences, two at least, that together
have ``LEAST_WORDS`` words. A single sentence of that length is a span too. Every span of the corpus is
hashed and counted in one global aggregate. The first occurrence of a span (smallest document id, then first
place in the text) stays; in all others the words that it covers are removed. Overlapping spans cover
repeated passages of any length.

A sentence ends with a word that ends in ``.``, ``!`` or ``?``, or at a line break. One of more than
``LONG_SENTENCE`` words is also cut into pieces, and further spans start at each piece. Each run of
``WINDOW`` words in it is cut before the word with the smallest hash, so the same words are cut at the same
places whatever surrounds them. A repeated run of 53 words or more therefore always holds a span, with or
without sentence ends. Only white space between words is ignored when spans are compared.

``n_removed`` counts the sentences that lost words.

Only spans that occur in several documents are joined back, and hot passages are combined before they are
shuffled, so no task holds all occurrences of one. Defined results: NULL and empty texts stay as they are;
documents without id are searched only for their own repeats; rows that share an id are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unfurl.llm import text
from unfurl.session import materialize

LEAST_WORDS = 15
LEAST_SENTENCES = 2
LONG_SENTENCE = 20
WINDOW = 8

IS_WORD = ~text.byte_class(text.WHITESPACE)
ENDS = text.byte_class(b".!?")
RESULT = "doc_id bigint, text string, n_sentences bigint, n_removed bigint"


def _cuts(hashes: np.ndarray, sentences: np.ndarray) -> np.ndarray:
    """The words before which long sentences are cut."""
    if len(hashes) < WINDOW:
        return np.zeros(0, np.int64)
    lengths = np.diff(sentences)
    left = np.repeat(sentences[1:], lengths) - np.arange(len(hashes))  # words up to the sentence's end
    at = np.flatnonzero((left >= WINDOW) & np.repeat(lengths > LONG_SENTENCE, lengths))
    return at + np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)[at].argmin(axis=1)


def _reach(units: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """From each unit, the fewest units of one text, ``least`` at least, with enough words: first and end word."""
    first = np.arange(len(units) - 1)
    end = np.maximum(first + least, np.searchsorted(units, units[:-1] + LEAST_WORDS))
    text_end = bounds[np.searchsorted(bounds, units[:-1], side="right")]
    whole = end < len(units)
    whole[whole] = units[end[whole]] <= text_end[whole]
    return units[first[whole]], units[end[whole]]


def _spans(part: text.Slice) -> tuple[text.Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words, the first word of each sentence and of each piece, and the spans: first word, end word and hash."""
    words = text.split_words(part, IS_WORD)
    count = len(words.hashes)
    breaks = np.concatenate(([0], np.cumsum(part.data == 10)))
    last = np.zeros(count, bool)
    last[:-1] = ENDS[part.data[words.ends[:-1] - 1]] | (breaks[words.starts[1:]] > breaks[words.ends[:-1]]) if count else False
    begins = np.zeros(count + 1, bool)
    begins[1:] = last
    begins[words.bounds] = True
    sentences = np.flatnonzero(begins)  # the last entry ends the last sentence
    begins[_cuts(words.hashes, sentences)] = True
    pieces = np.flatnonzero(begins)
    long = np.flatnonzero(np.diff(sentences) >= LEAST_WORDS)
    found = [_reach(sentences, words.bounds, LEAST_SENTENCES), _reach(pieces, words.bounds, 1), (sentences[long], sentences[long + 1])]
    first, end = np.divmod(np.unique(np.concatenate([a * (count + 1) + b for a, b in found])), count + 1)
    return words, sentences, pieces, first, end, text.hash_ranges(words.hashes, first, end)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans that occur in several documents, with each document but the first: ``doc_id``, ``spans``."""

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch.column(1)):
                words, _, _, first, _, hashes = _spans(part)
                owner = np.searchsorted(words.bounds, first, side="right") - 1
                ids = batch.column(0).slice(part.first, len(part)).take(pa.array(owner))
                yield pa.RecordBatch.from_arrays([ids, pa.array(hashes.view(np.int64))], names=["doc_id", "span"])

    columns = text.texts_of(docs).where("doc_id IS NOT NULL")
    found = materialize(columns.mapInArrow(spans, "doc_id bigint, span bigint"), "spans")
    shared = found.groupBy("span").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    later = found.join(materialize(shared.select("span", "first"), "shared-spans"), "span").where("doc_id > first")
    return later.groupBy("doc_id").agg(F.collect_set("span").alias("spans"))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text.slices(batch.column("text")):
            words, sentences, pieces, first, end, hashes = _spans(part)
            owner = np.searchsorted(words.bounds, first, side="right") - 1
            lists = batch.column("spans").slice(part.first, len(part))
            listed = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            holder = np.repeat(np.arange(len(part)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
            # A span goes if it is listed for its document or occurred earlier in it.
            keys = text.mix(hashes ^ text.mix(owner.astype(np.uint64)))
            again = np.ones(len(keys), bool)
            again[np.unique(keys, return_index=True)[1]] = False
            again |= np.isin(keys, text.mix(listed ^ text.mix(holder.astype(np.uint64))))
            size = len(words.hashes) + 1
            lost = np.concatenate(([0], np.cumsum(np.cumsum(np.bincount(first[again], minlength=size) - np.bincount(end[again], minlength=size))[:-1] > 0)))
            gone = np.diff(lost[pieces]) > 0
            removed = np.concatenate(([0], np.cumsum(np.diff(lost[sentences]) > 0)))[np.searchsorted(sentences, words.bounds)]
            n_sentences = np.diff(np.searchsorted(sentences, words.bounds))
            bounds = np.searchsorted(pieces, words.bounds)
            texts = batch.column("text").slice(part.first, len(part)).to_pylist()
            starts = np.append(words.starts, len(part.data))[pieces]
            for i in np.flatnonzero(np.diff(removed)).tolist():
                lines, stop = [], part.offsets[i]
                for s in range(bounds[i], bounds[i + 1]):
                    after = starts[s + 1] if s + 1 < bounds[i + 1] else part.offsets[i + 1]
                    if not gone[s]:
                        lines.append(part.data[stop if s == bounds[i] else starts[s] : after].tobytes())
                texts[i] = b"".join(lines).decode()
            ids = batch.column("doc_id").slice(part.first, len(part))
            yield pa.RecordBatch.from_arrays([ids, pa.array(texts, pa.string()), pa.array(n_sentences), pa.array(np.diff(removed))], names=["doc_id", "text", "n_sentences", "n_removed"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document without repeated passages: ``doc_id``, ``text``, ``n_sentences`` and ``n_removed``."""
    columns = text.texts_of(docs)
    return columns.join(materialize(repeated_spans(docs), "repeats"), "doc_id", "left").mapInArrow(_remove, RESULT)
