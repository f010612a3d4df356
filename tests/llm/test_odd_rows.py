"""Rows without an id are left out, and a repeated row comes back with its own result, changing no other."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from retail_mart.llm import bpe, lines, neighbours, packing, quality, simhash, substrings, token_counts, vector_groups, warc

LONG = "\n".join(f"an invented line of more than fifty bytes, which has number {i}" for i in range(6))
SHORT = "\n".join(f"line {i}" for i in range(6))
TEXTS = [(1, LONG), (2, LONG + "\nend"), (3, SHORT), (4, "x\n" + SHORT), (5, None)]
REPEATED = [1, 1, 3, 5]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, rows: list[tuple]):
    return spark.createDataFrame([(*row, None, None, None) for row in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def once(spark):
    return frame(spark, TEXTS).checkpoint()


@pytest.fixture(scope="module")
def odd(spark):
    return frame(spark, [*TEXTS, *((i, dict(TEXTS)[i]) for i in REPEATED), (None, "no id\n" + LONG), (None, None)]).checkpoint()


@pytest.mark.parametrize("operator", [
    lines.without_repeated_lines, substrings.without_repeated_strings, simhash.near_duplicate_groups, token_counts.token_counts, bpe.encoded_documents])
def test_documents(once, odd, operator):
    plain = {row.doc_id: row for row in operator(once).collect()}
    found = operator(odd).collect()
    assert Counter(row.doc_id for row in found) == Counter([*plain, *REPEATED])
    assert all(row == plain[row.doc_id] for row in found)


def test_quality_and_packing(spark, odd):
    labels = spark.createDataFrame([(1, 1), (1, 1), (3, 0), (None, 1), (4, None)], "doc_id long, quality int")
    expected = Counter([*dict(TEXTS), *REPEATED])
    assert Counter(row.doc_id for row in quality.scored_documents(odd, labels).collect()) == expected
    assert Counter(row.doc_id for row in packing.packed_documents(odd).where("start = 0").collect()) == expected


def test_pipeline_keeps_repeated_rows_until_near_duplicates_go(spark, odd):
    for name, stage in corpus_pipeline.STAGES[1:4]:
        found = Counter(row.doc_id for row in stage(spark, odd, "").collect())
        expected = Counter([*dict(TEXTS), *REPEATED])
        if stage is corpus_pipeline.keep_one_of_near_duplicates:
            expected = Counter([1, 3, 4, 5])
        assert found == expected, name


def test_vectors(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.01]), (3, [0.0, 1.0]), (None, [1.0, 0.0]), (None, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    near = neighbours.nearest_neighbours(vectors, F.lit(True), visit_share=1.0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in near] == [(1, 1, 2), (1, 2, 3), (2, 1, 1), (2, 2, 3), (3, 1, 2), (3, 2, 1)]
    groups = sorted(map(tuple, vector_groups.near_vector_groups(vectors).collect()))
    assert groups == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True)]


def test_vectors_of_another_length_have_no_neighbours(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.01]), (3, [1.0]), (4, [1.0, 0.0, 0.0]), (5, [1.0, 0.0, 0.0])] + [(i, [0.0, 1.0]) for i in (6, 7)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    near = neighbours.nearest_neighbours(vectors, F.lit(True), count=1).orderBy("query_id").collect()
    assert [(r.query_id, r.vec_id) for r in near] == [(1, 2), (2, 1), (6, 7), (7, 6)]
    groups = sorted(map(tuple, vector_groups.near_vector_groups(vectors).collect()))
    assert groups == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True), (5, 0, 5, True), (6, 1, 6, True), (7, 1, 6, False)]


def test_pages(spark):
    rows = [(1, "http://a.example/", "x"), (1, "http://a.example/", "x"), (2, None, "x"), (None, "http://a.example/", "x"), (None, None, None)]
    found = warc.archived_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to or 0) for r in found) == [(1, "revisit", 2), (1, "revisit", 2), (2, "response", 0)]
