"""Comparison reports on small hand-made feeds with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import numpy as np

from retail_mart import jobs
from retail_mart.plans import comparisons
from retail_mart.plans.star import Star

TRAIN = "id string, date string, store_nbr string, item_nbr string, unit_sales string, onpromotion string, file_name string, file_time timestamp"
SALES = "DATE date, STORE_NBR int, ITEM_KEY int, UNIT_SALES decimal(18,3)"
D = dt.date


def _rows(df):
    return sorted((tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()), key=str)


def _sales(spark, *rows):
    return spark.createDataFrame([(day, store, item, Decimal(units)) for day, store, item, units in rows], SALES)


def _train(spark, *rows):
    utc = dt.timezone.utc
    return spark.createDataFrame([(i, day, "1", "10", units, None, name, dt.datetime(*at, tzinfo=utc)) for i, day, units, name, at in rows], TRAIN)


def test_late_rows_and_corrections_are_told_apart(spark):
    rows = _train(
        spark,
        ("1", "2024-01-05", "4", "a", (2024, 1, 8)), ("1", "2024-01-05", "4", "a", (2024, 1, 8)),  # a repeated row counts once
        ("2", "2024-01-31", "6", "b", (2024, 2, 8, 23)), ("2", "2024-01-31", "5", "fix", (2024, 2, 9)),  # on time, corrected a day late
        ("3", "2024-01-09", "7", "c", (2024, 3, 1)),  # late
        ("4", "2024-01-10", "3", "a", (2024, 1, 15)), ("4", "2024-02-10", "3", "fix", (2024, 4, 1)),  # moves to February, late there
        ("5", "2024-02-01", "many", "b", (2024, 2, 8)), ("x", "2024-02-01", "9", "b", (2024, 2, 8)))
    assert _rows(comparisons.late_row_impact_by_month(rows)) == [
        (D(2024, 1, 1), 13.0, 1, 7.0, -4.0, 16.0, 3 / 13),
        (D(2024, 2, 1), 0.0, 0, 0.0, 3.0, 3.0, None)]


def test_class_when_sold_and_today(spark):
    columns = "FILE_NAME string, FILE_TIME timestamp, LINE_NO int, ITEM_NBR string, FAMILY string, CLASS string, PERISHABLE string"
    items = spark.createDataFrame([
        ("a", dt.datetime(2024, 1, 10, 12), 2, "10", "F", "1", "0"), ("b", dt.datetime(2024, 2, 10, 12), 2, "10", "F", "2", "0"),
        ("a", dt.datetime(2024, 1, 10, 12), 3, "20", "F", "2", "0")], columns)
    sales = _sales(spark, (D(2024, 1, 1), 1, 10, "1"), (D(2024, 2, 9), 1, 10, "2"), (D(2024, 2, 10), 1, 10, "4"),
                   (D(2024, 1, 1), 1, 20, "8"), (D(2024, 1, 1), 1, 30, "16"))
    assert _rows(comparisons.class_sales_restated(sales, items)) == [
        (1, 3.0, 0.0, 0.0, 3.0), (2, 12.0, 15.0, 3.0, 0.0), (None, 16.0, 16.0, 0.0, 0.0)]


def test_cluster_shares_around_a_change(spark):
    columns = "STORE_NBR int, CITY string, STATE string, TYPE string, CLUSTER string, FILE_NAME string, FILE_TIME timestamp"
    stores = spark.createDataFrame([
        (1, None, None, None, "5", "a", dt.datetime(2024, 1, 1, 9)), (2, None, None, None, "6", "a", dt.datetime(2024, 1, 1, 9)),
        (1, None, None, None, None, "b", dt.datetime(2024, 1, 2, 9)),  # names no cluster, so it changes none
        (1, None, None, None, "6", "c", dt.datetime(2024, 1, 3, 9))], columns)
    sales = _sales(spark, (D(2023, 12, 31), 1, 10, "99"), (D(2024, 1, 2), 1, 10, "3"), (D(2024, 1, 2), 2, 10, "1"),
                   (D(2024, 1, 3), 1, 10, "2"), (D(2024, 1, 4), 2, 10, "2"), (D(2024, 1, 4), 3, 10, "4"))
    assert _rows(comparisons.store_cluster_drift(sales, stores)) == [(1, "c", D(2024, 1, 3), 5, 6, 0.75, 0.0, 0.25, 0.5)]


def test_growth_leaves_out_new_stores(spark):
    stores = spark.createDataFrame([(1, "North"), (2, "North")], "STORE_KEY int, STATE string")
    sales = _sales(spark, (D(2022, 12, 5), 1, 10, "1"), (D(2023, 1, 5), 1, 10, "2"), (D(2024, 1, 5), 1, 10, "3"),
                   (D(2023, 1, 5), 2, 10, "10"), (D(2024, 1, 5), 2, 10, "20"), (D(2024, 1, 5), 3, 10, "5"))
    found = {(r[0], r[1]): r[2:] for r in _rows(comparisons.like_for_like_growth(sales, stores))}
    assert found[("North", D(2024, 1, 1))] == (23.0, 1, 3.0, 2.0, 0.5)  # store 2 opened in the base month
    assert found[(None, D(2024, 1, 1))] == (5.0, 0, 0.0, 0.0, None)
    assert len(found) == 4


def test_store_feeds_that_disagree(spark):
    columns = "CITY string, STATE string, TYPE string, CLUSTER string"
    csv = spark.createDataFrame([
        (1, "Quito ", None, "A", "03"), (1, "Quito", " ", "A", "3"), (2, "Quito", "S", "A", "1"), (2, "Lima", "S", "A", ""),
        (3, "Quito", "S", "A", "1"), (None, "Quito", "S", "A", "1")], f"STORE_NBR int, {columns}")
    json = spark.createDataFrame([(1, "Quito", None, "A", "3"), (2, "Quito", "S", "A", "1"), (4, "Quito", "S", "A", "1")],
                                 f"STORE_KEY int, {columns}")
    assert _rows(comparisons.reconcile_store_feeds(csv, json)) == [
        (2, "different", "city,cluster"), (3, "csv_only", None), (4, "json_only", None)]


def test_store_groups_are_closer_than_clusters(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    star = Star(spark, folder)
    mixes: dict[int, dict[str, float]] = {}
    for row in comparisons.sales_mix(star.sales, star.dim_items).collect():
        mixes.setdefault(row.STORE_NBR, {})[row.FAMILY] = row.SHARE
    families = sorted({f for mix in mixes.values() for f in mix})
    rows = jobs.group_stores_by_sales_mix(spark, folder).collect()
    assert sorted(r.STORE_NBR for r in rows) == sorted(mixes)
    points = np.array([[mixes[r.STORE_NBR].get(f, 0.0) for f in families] for r in rows])
    assert np.allclose(points.sum(axis=1), 1)

    def spread(labels):
        means = {g: points[[i for i, x in enumerate(labels) if x == g]].mean(axis=0) for g in set(labels)}
        own = np.array([np.linalg.norm(p - means[g]) for p, g in zip(points, labels)])
        nearest = np.array([min(np.linalg.norm(p - m) for m in means.values()) for p in points])
        return (own ** 2).sum(), (own - nearest).max()

    clusters, groups = [r.CLUSTER for r in rows], [r.GROUP_NBR for r in rows]
    assert min(groups) >= 1 and max(groups) <= len(set(clusters))
    assert spread(groups)[0] <= spread(clusters)[0] + 1e-12
    assert spread(groups)[1] <= 1e-6


def test_store_groups_without_sales(spark):
    items = spark.createDataFrame([], "ITEM_KEY int, FAMILY string")
    stores = spark.createDataFrame([], "STORE_KEY int, CLUSTER int")
    assert comparisons.group_stores_by_sales_mix(_sales(spark, (D(2024, 1, 1), 1, 1, "1")), items, stores).collect() == []
