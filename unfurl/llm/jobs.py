"""Ready-made corpus jobs over a folder of tables: ``job(spark, tables_dir) -> DataFrame``.

The folder holds ``documents`` (doc_id, text, ...), ``benchmark`` (item_id, text), ``labels`` (doc_id, quality)
and ``pages`` (page_id, url, html). Every job covers its whole table and returns a row per document, page or piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.llm import (
    decision_list,
    fill_in_middle,
    near_duplicates,
    packing,
    personal_data,
    positional_index,
    quality_classifier,
    ranked_search,
    repeated_passages,
    shards,
    statistics,
    token_files,
    tokens,
    url_rules,
    web_archives,
)
from unfurl.llm.url_rules import ALLOW, BLOCK, FixedRule
from unfurl.session import materialize, work_dir

#: The fixed address rules: host suffix and path prefix.
ADDRESS_RULES = [
    FixedRule(ALLOW, "org"),
    FixedRule(BLOCK, "example.org", "/es/"),
    FixedRule(BLOCK, "example.org", "/en/1"),
    FixedRule(ALLOW, "com", "/fr/"),
    FixedRule(BLOCK, "com", "/de/"),
]

#: One labelled document in this many is held out from training.
FOLDS = 5


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie inside phrases of benchmark items, and which items occur."""
    index = positional_index.build_index(_table(spark, tables_dir, "documents"))
    found = positional_index.search(index, _table(spark, tables_dir, "benchmark"), width=10, slack=2)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "near_items",
    )


def token_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's place, length and checksum."""
    path = work_dir(spark, "token-files")
    token_files.write_tokens(_table(spark, tables_dir, "documents"), path, tokens.vocabulary("byte_bpe_50k.json"), end_id=2)
    return token_files.read_tokens(spark, path, with_ids=False)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of each document, and the one of each group to keep."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens go when the corpus is packed into sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokens.vocabulary("word_bpe_49k.json"), end_id=1)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document among eight, and where it would be with a ninth."""
    tree = shards.cluster(8)
    placed = shards.assign(_table(spark, tables_dir, "documents"), tree, shards.grown(tree, 8))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def judged_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block each page's address, by fixed rules or by rules mined from those."""
    return url_rules.judge(_table(spark, tables_dir, "pages"), ADDRESS_RULES)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has too."""
    return repeated_passages.remove_repeats(_table(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data: counts of base spans, and all spans."""
    found = personal_data.find(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda span: span["base"])

    def count(kind: str) -> Column:
        number = personal_data.KINDS.index(kind)
        return F.size(F.filter(base, lambda span: span["kind"] == number)).cast("bigint").alias(f"n_{kind}")

    counts = map(count, ("email", "ip", "card", "phone"))
    spans = personal_data.as_text(F.col("spans")).alias("spans")
    return found.select("row.doc_id", *counts, F.sha2(personal_data.as_text(base), 256).alias("base_sha256"), spans)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability of being good, learned from labels outside the held-out fold."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    labels = _table(spark, tables_dir, "labels").where(~held_out)
    scored = quality_classifier.classify(_table(spark, tables_dir, "documents"), labels)
    predicted = (F.col("score") >= quality_classifier.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass fixed limits and a learned decision list, with the rule that rejects one."""
    measured = materialize(statistics.statistics(_table(spark, tables_dir, "documents")), "statistics")
    rows, labels = statistics.labelled_sample(measured, _table(spark, tables_dir, "labels"), "quality", quality_classifier.SAMPLE_ROWS)
    rules = decision_list.learn(rows, labels, statistics.FEATURES)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    number = decision_list.verdict(rules)
    names = F.array(F.lit("none"), *(F.lit(str(rule)) for rule in rules))
    return measured.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (number == 0)).alias("kept"),
        names[number].alias("learned_rule"),
    )


def rearranged_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document arranged for fill-in-the-middle training, and checksums of it and of the way back."""
    found = fill_in_middle.restore(fill_in_middle.rearrange(_table(spark, tables_dir, "documents")))
    checksums = (F.sha2(F.col(name), 256).alias(f"{name}_sha256") for name in ("output", "restored"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *checksums)


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents closest to each benchmark item in the words they use."""
    docs = _table(spark, tables_dir, "documents")
    found = ranked_search.search(ranked_search.build_index(docs), docs, _table(spark, tables_dir, "benchmark"), 50, "item_id")
    return found.withColumnRenamed("query_id", "item_id")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to web archives and read back how each was stored, with its size and digest."""
    path = work_dir(spark, "web-archives")
    web_archives.write_archives(_table(spark, tables_dir, "pages"), path)
    return web_archives.stored_pages(web_archives.read_archives(spark, path))
