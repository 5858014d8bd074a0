"""From raw documents to packed training sequences, in five stored stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. All but the last return documents
with the columns they came with. ``run`` stores every stage's result as Parquet in the shared work folder
and hands the stored rows to the next one, so a lost executor never costs more than its tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.llm import near_duplicates, packing, personal_data, positional_index, quality_classifier, tokens
from unfurl.session import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality_classifier.keep_good(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, alike in 80 percent of their shingles or more."""
    return near_duplicates.deduplicate(docs, percent=80)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold passages of benchmark items."""
    return positional_index.decontaminate(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets, and count the characters anew."""
    return personal_data.mask(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them, with their ids, into sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokens.vocabulary("word_bpe_49k.json"), end_id=1, with_ids=True, cached_pieces=100_000)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
