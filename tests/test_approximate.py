"""Approximate and sampled reports checked against exact computations within their error bounds."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from retail_mart import functions as rf
from retail_mart.plans import quality, reports
from retail_mart.plans.star import Star


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return Star(spark, os.path.join(data_dir, "sf0.01"))


def test_approx_distinct_items_within_bounds(star):
    sales = star.sales.withColumn("MONTH", rf.month_start("DATE"))
    exact = {(r.STORE_NBR, r.MONTH): r.n for r in sales.groupBy("STORE_NBR", "MONTH").agg(
        F.countDistinct("ITEM_KEY").alias("n")).collect()}
    approx = {(r.STORE_NBR, r.MONTH): r.ITEMS_APPROX
              for r in reports.approx_distinct_items_per_store_month(star.sales).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert approx[key] >= 1
        if n <= 100:
            assert abs(approx[key] - n) <= 2
        else:
            assert abs(approx[key] - n) <= 0.08 * n


def test_approx_quantiles_rank_condition(star):
    out = reports.approx_sales_quantiles_by_family(star.sales, star.dim_items).collect()
    rows = star.sales.join(star.dim_items.select("ITEM_KEY", "FAMILY"), "ITEM_KEY")
    values = {}
    for r in rows.select("FAMILY", F.col("UNIT_SALES").cast("double").alias("u")).collect():
        values.setdefault(r.FAMILY, []).append(r.u)
    assert {r.FAMILY for r in out} == set(values)
    for r in out:
        vals = values[r.FAMILY]
        n = len(vals)
        assert r.LINES == n and r.P50 <= r.P90 <= r.P99
        slack = max(0.01 * n, 1)
        for q, v in ((0.5, r.P50), (0.9, r.P90), (0.99, r.P99)):
            below = sum(1 for x in vals if x <= v)
            assert abs(below - q * n) <= slack + sum(1 for x in vals if x == v)


def test_heavy_hitters_match_exact_counts(star):
    counts = {r.ITEM_KEY: r.n for r in star.sales.groupBy("ITEM_KEY").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    out = {r.ITEM_KEY: r for r in reports.heavy_hitter_items(star.sales).collect()}
    for item, n in counts.items():
        if n >= 0.01 * total:
            assert item in out
        if n < 0.009 * total:
            assert item not in out
    for item, r in out.items():
        assert abs(r.ROWS_APPROX - counts[item]) <= 0.001 * total
        assert math.isclose(r.SHARE_APPROX, r.ROWS_APPROX / total)


def test_sample_per_store_within_bounds_and_repeatable(star):
    sample = quality.sample_train_rows_by_store(star.sales, 0.01, 11)
    per_store = {r.STORE_NBR: r.n for r in star.sales.groupBy("STORE_NBR").agg(F.count(F.lit(1)).alias("n")).collect()}
    kept = {r.STORE_NBR: r.n for r in sample.groupBy("STORE_NBR").agg(F.count(F.lit(1)).alias("n")).collect()}
    for store, n in per_store.items():
        k = kept.get(store, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 2
    ids = {r.ID for r in sample.collect()}
    assert ids == {r.ID for r in quality.sample_train_rows_by_store(star.sales, 0.01, 11).collect()}
    assert ids != {r.ID for r in quality.sample_train_rows_by_store(star.sales, 0.01, 12).collect()}
    sampled = {tuple(r) for r in sample.collect()}
    assert sampled <= {tuple(r) for r in star.sales.collect()}
