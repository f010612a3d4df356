"""Web archives as exact round trips, quality scores by held-out accuracy, and the whole pipeline."""

from __future__ import annotations

import base64
import hashlib
import os

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from retail_mart.llm import quality, warc
from retail_mart.llm.common import table


def test_archives_give_every_page_back(spark):
    pages = [(1, "http://www.example.org/a?b=1", "<p>one</p>"), (2, "http://example.org/a", "<p>one</p>"), (3, None, None), (4, "not an address\r\nX: y", ""),
             (5, "http://[broken", "é\r\n\r\nx"), (6, "http://example.org/a", "<p>one</p>"), (7, "http://example.org/long", "z" * 300_000)]
    found = {r.page_id: r for r in warc.archived_pages(spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, key string")).collect()}
    assert len(found) == len(pages)
    latest = {(html or ""): page for page, _, html in pages}
    for page, _, html in pages:
        data, row = (html or "").encode(), found[page]
        assert (row.payload_bytes, row.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        original = latest[html or ""]
        assert (row.record_type, row.refers_to) == (("response", None) if original == page else ("revisit", original))


def test_addresses_sort_by_reversed_host():
    assert warc.url_key("http://www.Example.org/A?b=1") == "org,example)/a?b=1"
    assert warc.url_key("http://sub.example.org:8080") == "org,example,sub:8080)/"


def test_sorted_lookups_read_each_index_block_once(spark, tmp_path):
    folder = warc.shared_uri(str(tmp_path))
    rows = [(f"org,site{i % 90})/{i}", i, f"file{i % 7}", i * 10, 10) for i in range(3_000)]
    captures = spark.createDataFrame(rows, "key string, page_id long, file string, offset long, length long")
    index = warc.CaptureIndex([tuple(r) for r in warc.write_index(captures, folder, block_lines=10).collect()])
    reads, read = [], index.files.read
    index.files.read = lambda *place: reads.append(place) or read(*place)
    assert [index.find(*row[:2]) for row in sorted(rows)] == [row[2:] for row in sorted(rows)]
    assert len(reads) == len(set(reads)) <= 3_000 / 10 + 2 * len(index.index_files)
    assert index.find("org,site1)/none", 1) is None


def test_no_pages_give_no_records(spark):
    assert warc.archived_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_quality_of_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    scored = quality.score_quality(spark, folder)
    labelled = scored.join(table(spark, folder, "labels"), "doc_id").where("held_out and quality is not null")
    right, rows = labelled.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert rows > 50 and right >= 0.95


def test_scores_without_labels_or_documents(spark, documents, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.score for r in quality.scored_documents(documents, labels).collect()} == {1.0}
    assert quality.scored_documents(nothing, labels).count() == 0


@pytest.mark.parametrize(("lines", "other_labels"), [(300, 0), (3, 20_000)])
def test_labels_of_long_or_few_documents_are_learnt(spark, lines, other_labels):
    texts = ["$$ 77 ## 77 ## WIN\n" * lines, "the river walks slowly north\n" * lines]  # made up for the test
    docs = spark.createDataFrame([(i, texts[i % 2]) for i in range(40)], "doc_id long, text string")
    labels = spark.range(40 + other_labels).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("quality"))
    found = quality.scored_documents(docs, labels, fit_docs=20).collect()
    assert {r.doc_id: r.predicted for r in found} == {i: i % 2 for i in range(40)}


def test_pipeline_stages_keep_their_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = table(spark, folder, "documents")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == corpus_pipeline.COLUMNS, name
        assert 0 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == before
