"""Write a corpus as token ids in compact binary files, in id order, and read them back.

:func:`write_tokens` sorts the documents by id across tasks, tokenizes each text, ends each document
with an end id and packs the ids with Simple-8b. A file is a Parquet file of blocks, so that Spark's
writers store it on any file system and a lost executor leaves no half-written file. A block holds
whole documents, about ``block_bytes`` of text:

=========  =====================================================================
file       number of the file; files and the blocks in them are in id order
first      ids in its file before the block
doc_ids    ids of its documents
lengths    token ids of each document, the end id included
words      Simple-8b words, little-endian 64-bit
escapes    numbers too wide for a word, little-endian 64-bit
=========  =====================================================================

:func:`read_tokens` decodes whole blocks and adds each document's position in the whole id stream.

Defined results: a NULL or empty text is a document of only its end id; repeated rows are written as
often as they occur; documents without id come first. Other columns are not written.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.llm import simple8b, text, tokens

BLOCK = "file int, first bigint, doc_ids array<bigint>, lengths array<int>, words binary, escapes binary"
DOCUMENT = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
BLOCK_BYTES = 4 << 20


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int, block_bytes: int = BLOCK_BYTES) -> None:
    """Write the tokens of all documents below ``path``. ``definition`` is a tokenizer file's text."""
    sent = docs.sparkSession.sparkContext.broadcast(definition)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file, first = tokens.tokenizer(sent.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in text.slices(batch.column(1), block_bytes):
                ids, bounds = encoder.encode(part)
                ids = np.insert(ids, bounds[1:], end_id)
                words, escapes = simple8b.encode(ids)
                columns = [
                    pa.array([file], pa.int32()),
                    pa.array([first], pa.int64()),
                    pa.array([batch.column(0).slice(part.first, len(part)).to_pylist()], pa.list_(pa.int64())),
                    pa.array([np.diff(bounds) + 1], pa.list_(pa.int32())),
                    pa.array([words.astype("<u8").tobytes()], pa.binary()),
                    pa.array([escapes.astype("<u8").tobytes()], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["file", "first", "doc_ids", "lengths", "words", "escapes"])
                first += len(ids)

    columns = text.texts_of(docs)
    ordered = columns.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCK).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Read a token folder: one row per document with its place in the id stream.

    Columns: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``
    (checksum of the ids as little-endian 32-bit integers) and, unless switched off, ``ids``. To place
    the files in the stream, one total per file is gathered.
    """
    stored = spark.read.parquet(path)
    end = F.col("first") + F.aggregate("lengths", F.lit(0).cast("bigint"), lambda total, n: total + n)
    starts, total = {}, 0
    for file, size in sorted(stored.groupBy("file").agg(F.max(end)).collect()):
        starts[file], total = total, total + size

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                file, first, doc_ids, lengths, words, escapes = (batch.column(c)[row] for c in range(6))
                numbers = simple8b.decode(*(np.frombuffer(x.as_py(), "<u8") for x in (words, escapes))).astype("<u4")
                lengths = lengths.values.to_numpy().astype(np.int64)
                bounds = np.concatenate(([0], np.cumsum(lengths)))
                checks = [zlib.crc32(numbers[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                columns = [doc_ids.values, pa.array(starts[file.as_py()] + first.as_py() + bounds[:-1]), pa.array(lengths), pa.array(checks, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(numbers.astype(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"][: len(columns)])

    columns = stored.select("file", "first", "doc_ids", "lengths", "words", "escapes")
    return columns.mapInArrow(documents, DOCUMENT + (", ids array<bigint>" if with_ids else ""))
