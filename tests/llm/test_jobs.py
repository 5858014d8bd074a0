"""The ready-made jobs and the whole pipeline over the small tables."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm import test_fill_in_middle, test_ranked_search, test_web_archives
from tests.llm.test_near_duplicates import brute
from tests.llm.test_personal_data import expected as base_spans
from unfurl.llm import jobs


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def texts(folder):
    return {r["doc_id"]: r["text"] or "" for r in pq.read_table(f"{folder}/documents.parquet").to_pylist()}


def lower(value):
    return re.sub("[A-Z]", lambda m: m[0].lower(), value or "")


def test_benchmark_hits(spark, folder):
    windows, lists = defaultdict(set), defaultdict(set)
    for item in pq.read_table(f"{folder}/benchmark.parquet").to_pylist():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(item["text"]))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(str(item["item_id"]))
    sizes = {len(w) for w in windows}
    found = {r.doc_id: r for r in jobs.benchmark_hits(spark, folder).collect()}
    for i, value in texts(folder).items():
        words, hit = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(value)), set()
        for size in sizes:
            for a in range(len(words) - size + 1):
                if (window := tuple(words[a : a + size])) in windows:
                    hit |= set(range(a, a + size))
                    lists[i] |= windows[window]
        assert (found[i].n_words, found[i].n_hit, found[i].n_items) == (len(words), len(hit), len(lists[i]))
    assert any(r.contaminated for r in found.values())


def test_near_duplicate_groups(spark, folder):
    found = jobs.near_duplicate_groups(spark, folder).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute(list(texts(folder).items()))


def test_quality_verdicts_count_words_and_repeats(spark, folder):
    found = {r.doc_id: r for r in jobs.quality_verdicts(spark, folder).collect()}
    for i, value in texts(folder).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", value)
        places = defaultdict(list)
        for a in range(len(words) - 4):
            places[tuple(words[a : a + 5])].append(a)
        repeated = {a + k for starts in places.values() if len(starts) > 1 for a in starts for k in range(5)}
        lines = [line for line in value.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", value)), len(lines) - len(set(lines)), len(repeated))
        assert found[i][1:6] == expected
        assert found[i].base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_personal_data_counts(spark, folder):
    found = {r.doc_id: r for r in jobs.personal_data_spans(spark, folder).collect()}
    for i, value in texts(folder).items():
        spans = base_spans(value)
        assert [found[i][f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [spans.count(f"{kind}:") for kind in ("email", "ip", "card", "phone")]
        assert set(filter(None, spans.split(","))) <= set(found[i].spans.split(","))


def test_rearranged_texts(spark, folder):
    found = {r.doc_id: r for r in jobs.rearranged_texts(spark, folder).collect()}
    sha = lambda value: hashlib.sha256(value.encode()).hexdigest()
    for i, value in texts(folder).items():
        *facts, output = test_fill_in_middle.expected(value, i)
        assert tuple(found[i]) == (i, *facts, sha(output), sha(value))


def test_ranked_documents(spark, folder):
    items = {r["item_id"]: set(test_ranked_search.words(r["text"])) for r in pq.read_table(f"{folder}/benchmark.parquet").to_pylist()}
    expected = test_ranked_search.brute(list(texts(folder).items()), items, 50)
    assert sorted(map(tuple, jobs.ranked_documents(spark, folder).collect())) == expected


def test_archived_pages(spark, folder):
    pages = [(r["page_id"], r["url"], r["html"], None) for r in pq.read_table(f"{folder}/pages.parquet").to_pylist()]
    assert Counter(map(tuple, jobs.archived_pages(spark, folder).collect())) == test_web_archives.expected(pages)


def test_quality_scores_separate_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = {r["doc_id"]: r["quality"] for r in pq.read_table(f"{folder}/labels.parquet").to_pylist()}
    rows = [r for r in jobs.quality_scores(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in rows)
    assert sum(r.predicted == labels[r.doc_id] for r in rows) >= 0.95 * len(rows)


def test_every_document_goes_through_the_pipeline_once(spark, data_root):
    import corpus_pipeline

    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns and 0 < docs.count() <= kept
        kept = docs.count()
    packed = corpus_pipeline.run(spark, folder).collect()
    assert len({r.doc_id for r in packed}) == kept
