"""Delivery checks on hand-made rows, with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from retail_mart.plans import quality, reports

COLUMNS = "id string, date string, store_nbr string, item_nbr string, unit_sales string, onpromotion string, file_name string, file_time timestamp"


def _train(spark, rows):
    return spark.createDataFrame([(*r[:7], dt.datetime(2024, 1, r[7])) for r in rows], COLUMNS)


def test_a_file_sent_four_times_gives_six_pairs(spark):
    body = [("1", "2024-01-01", "1", "7", "2.0", None), ("1", "2024-01-01", "1", "7", "2.0", None), (None, "", "1", "7", "x", "True")]
    rows = [(*b, f"f{k}", k) for k in range(1, 5) for b in body]
    rows += [(*body[0], "g", 9), (*body[2], "g", 9), (*body[2], "g", 9)]  # as many rows, but repeated otherwise
    found = {(r.RESENT, r.ORIGINAL, r.ROWS) for r in quality.resent_files(_train(spark, rows)).collect()}
    assert found == {(f"f{a}", f"f{b}", 3) for a in range(1, 5) for b in range(1, a)}


def test_duplicate_ids_count_files_and_versions(spark):
    rows = [("1", "2024-01-01", "1", "7", "2.0", None, "a", 1), ("1", "2024-01-01", "1", "7", "2.0", None, "a", 1),
            ("1", "2024-01-01", "1", "7", "5.0", None, "b", 3), ("2", "2024-01-01", "1", "7", "2.0", None, "a", 1),
            (None, None, None, None, None, None, "a", 1), (None, None, None, None, None, None, "a", 1), ("x", "", "", "", "", "", "b", 3), ("x", "", "", "", "", "", "b", 3)]
    found = quality.duplicate_train_ids(_train(spark, rows)).collect()
    assert [(r.ID, r.ROWS, r.FILES, r.VERSIONS, r.FIRST_FILE_TIME.day, r.LAST_FILE_TIME.day) for r in found] == [(1, 3, 2, 2, 1, 3)]


def _sales(spark, rows):
    return spark.createDataFrame(rows, "STORE_NBR int, ITEM_KEY int, DATE string").withColumn("DATE", F.col("DATE").cast("date"))


def test_cold_pairs_and_coverage_and_heavy_items(spark):
    sales = _sales(spark, [(1, 10, "2024-01-01")] * 98 + [(2, 11, "2024-01-05"), (1, 11, "2024-02-01")])
    events = spark.createDataFrame([(1, 10), (2, 10), (2, 10), (2, 99), (None, 10)], "STORE_NBR int, ITEM_KEY int")
    cold = {tuple(r) for r in quality.cold_start_pairs(events, sales).collect()}
    assert cold == {(2, 10, 2, True), (2, 99, 1, False)}
    cover = {(r.ITEM_KEY, r.MONTH.month, r.STORES, r.ACTIVE_STORES, r.SHARE) for r in reports.item_store_coverage(sales).collect()}
    assert cover == {(10, 1, 1, 2, 0.5), (11, 1, 1, 2, 0.5), (11, 2, 1, 1, 1.0)}
    heavy = {tuple(r) for r in reports.heavy_hitter_items(sales, 0.02).collect()}
    assert heavy == {(10, 98, 0.98), (11, 2, 0.02)}
    assert reports.heavy_hitter_items(sales.limit(0)).count() == 0


def test_late_rows_by_delay(spark):
    days = ["2024-01-02", "2024-01-01", "2024-01-01", "2023-12-10", "2023-12-09", "2023-10-11", "2023-10-10", "soon"]  # 7, 8, 8, 30, 31, 90 and 91 days late
    rows = [(str(i), day, "1", "7", "2.0", None, "a", 9) for i, day in enumerate(days)] + [("9", "2023-01-01", "x", "7", "2.0", None, "a", 9)]
    found = {tuple(r) for r in quality.late_train_rows(_train(spark, rows)).collect()}
    assert found == {(1, "8-30", 3, 30), (1, "31-90", 2, 90), (1, "91+", 1, 91)}


def test_manifest_and_promotion_flags(spark):
    rows = [("1", "2024-01-01", "1", "7", "2.0", " TRUE ", "a", 3), ("1", "2024-01-01", "1", "7", "2.0", "0", "a", 3), ("1x", "2024-01-02", "1", "7", "2.0", "", "a", 4),
            ("2", "soon", "1", "7", "2.0", "True", "a", 3), ("3", "2024-01-31", "1", "7", "2.0", None, "b", 5), ("4", "2024-01-30", "1", "7", "2.0", "maybe", "b", 5)]
    files = {r.FILE_NAME: (r.FILE_TIME.day, r.ROWS, r.MIN_DATE.day, r.MAX_DATE.day, r.DISTINCT_IDS) for r in quality.train_file_manifest(_train(spark, rows)).collect()}
    assert files == {"a": (4, 4, 1, 2, 3), "b": (5, 2, 30, 31, 2)}
    bad = {r.FILE_NAME: r.BAD_ROWS for r in quality.train_file_manifest(_train(spark, rows)).collect()}
    assert bad == {"a": 2, "b": 1}  # an id and a date in one file, a flag in the other
    flags = [tuple(r) for r in quality.promo_flag_coverage_by_month(_train(spark, rows)).collect()]
    assert flags == [(dt.date(2024, 1, 1), 5, 2, 1, 1, 0.4)]
