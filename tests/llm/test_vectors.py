"""Nearest neighbours and vector groups against brute force over invented vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from retail_mart.llm import neighbours, vector_groups

SCHEMA = "vec_id long, embedding array<float>, label int, node long, cell int"


@pytest.fixture(scope="module")
def rows() -> dict[int, list | None]:
    """Clusters, a large group of identical vectors, scaled copies, and vectors without a direction."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    vectors = [c + 0.08 * rng.normal(size=16) for c in centres for _ in range(12)] + [centres[0]] * 150 + [5 * centres[0]]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, []]
    return dict(enumerate([*(v.astype(np.float32).tolist() for v in vectors), *odd]))


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 0, 7, 7) for i, v in rows.items()], SCHEMA).repartition(4).checkpoint()


@pytest.fixture(scope="module")
def cosines(rows) -> tuple[np.ndarray, np.ndarray]:
    ids = np.array(list(rows)[:-6])
    units = np.array([rows[i] for i in ids], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    return ids, units @ units.T


@pytest.mark.parametrize(("cell_rows", "pivots"), [(20, None), (8192, None), (20, 30), (8192, 7)])
def test_groups_match_brute_force(vectors, cosines, rows, cell_rows, pivots):
    ids, cosine = cosines
    found = {r.vec_id: r for r in vector_groups.near_vector_groups(vectors, 0.95, cell_rows, pivots).collect()}
    near = cosine >= 0.95
    group = ids.copy()
    while (new := np.where(near, group[None, :], len(rows)).min(axis=1)).tolist() != group.tolist():
        group = new
    assert [found[i].n_links for i in ids] == (near.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in ids] == group.tolist()
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in list(rows)[-6:])
    assert len(found) == len(rows)


def test_clusters_get_pivots_of_their_own_and_other_vectors_few():
    rng = np.random.default_rng(4)
    units = lambda rows: rows / np.linalg.norm(rows, axis=1, keepdims=True)
    loose = units(rng.normal(size=(2000, 32)))
    tight = units(np.repeat(loose[:50], 40, axis=0) + 0.02 * rng.normal(size=(2000, 32)))
    paying = lambda rows: vector_groups.pivots_that_pay(rows, vector_groups.spread_pivots(rows, 64), 50_000, 0.32, 8192)
    assert paying(loose) < paying(tight)


@pytest.mark.parametrize("block", [16, 16_384])
def test_neighbours_are_exact_where_they_are_found(vectors, cosines, block, monkeypatch):
    monkeypatch.setattr(neighbours, "ENTRY_BLOCK", block)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", block)
    ids, cosine = cosines
    answers: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(vectors, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        answers.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    hits = 0
    for query in ids[ids % 10 == 0]:
        own = answers[query]
        score = {i: cosine[query, i] for i in ids if i != query}
        assert [rank for rank, *_ in own] == [1, 2, 3, 4, 5]
        assert all(abs(score[i] - s) < 1e-12 for _, i, s in own)
        hits += len({i for _, i, _ in own} & set(sorted(score, key=lambda i: (-round(score[i], 12), i))[:5]))
    assert hits / 5 / len(answers) >= 0.9


def test_fewer_vectors_than_neighbours(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 0, 0, 0), (1, [1.0, 1.0], 0, 0, 0), (2, [1.0, 1.0], 0, 0, 0)], SCHEMA)
    found = neighbours.nearest_neighbours(few, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(0, 1, 1), (0, 2, 2)]


def test_few_vectors_far_apart_are_all_found(spark):
    apart = spark.createDataFrame([(0, [1.0, 0.0], 0, 0, 0), (1, [0.6, 0.8], 0, 0, 0), (2, [0.0, 1.0], 0, 0, 0)], SCHEMA)
    found = neighbours.nearest_neighbours(apart, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in found] == [(1, 1), (2, 2)]


def test_empty_tables_give_empty_results(vectors):
    assert neighbours.nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0
    assert vector_groups.near_vector_groups(vectors.limit(0)).count() == 0
