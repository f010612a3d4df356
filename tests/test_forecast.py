"""Forecasts: complete, non-negative output and held-out accuracy against simple baselines."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from retail_mart import jobs
from retail_mart.plans import forecast
from retail_mart.plans.star import Star


def test_transactions_beat_same_weekday_mean(spark, data_dir):
    star = Star(spark, os.path.join(data_dir, "sf0.01"))
    row = forecast.holdout_transactions(star.fact_transactions, star.staged_holidays, "2024-06-15", "2024-06-30").first()
    assert row.ROWS > 0 and row.MODEL_MAPE <= row.BASELINE_MAPE


def test_unit_sales_beat_pair_mean(spark, data_dir):
    star = Star(spark, os.path.join(data_dir, "sf0.01"))
    row = forecast.holdout_unit_sales(star.sales, star.dim_items, star.staged_holidays, "2024-06-15", "2024-06-30").first()
    assert row.ROWS > 0 and row.MODEL_RMSLE <= row.BASELINE_RMSLE


def test_forecast_outputs_cover_targets(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    units = jobs.forecast_unit_sales(spark, folder)
    targets = Star(spark, folder).current_events
    assert units.count() == targets.count() == units.select("ID").distinct().count()
    values = [r.PREDICTED_UNITS for r in units.collect()]
    assert all(v is not None and math.isfinite(v) and v >= 0 for v in values)
    tx = jobs.forecast_store_transactions(spark, folder)
    per_store = tx.groupBy("STORE_NBR").agg(F.count(F.lit(1)).alias("n")).collect()
    assert per_store and all(r.n == 16 for r in per_store)
    assert tx.where(F.col("PREDICTED_TRANSACTIONS").isNull() | (F.col("PREDICTED_TRANSACTIONS") < 0)).count() == 0


def _forecast(spark, sales, targets, holidays=()):
    """Predicted units by target id, from hand-made rows."""
    sales = spark.createDataFrame(sales, "STORE_NBR int, ITEM_KEY int, DATE string, UNIT_SALES double").withColumn("DATE", F.col("DATE").cast("date"))
    targets = spark.createDataFrame(targets, "ID int, STORE_NBR int, ITEM_KEY int, DATE string").withColumn("DATE", F.col("DATE").cast("date"))
    items = spark.createDataFrame([(10, "BREAD"), (11, "EGGS"), (12, "BREAD")], "ITEM_KEY int, FAMILY string")
    days = spark.createDataFrame([(d, "National") for d in holidays], "DATE string, LOCALE string").withColumn("DATE", F.col("DATE").cast("date"))
    return {r.ID: r.PREDICTED_UNITS for r in forecast.forecast_unit_sales(sales, targets, items, days, "2024-07-01").collect()}


def test_cold_pairs_get_item_family_or_store_prior(spark):
    sales = [(1, 10, f"2024-06-{d:02d}", 3.0) for d in range(1, 31)] + [(2, 11, f"2024-06-{d:02d}", 1.0) for d in range(1, 31)]
    out = _forecast(spark, sales, [(1, 1, 10, "2024-07-02"), (2, 2, 10, "2024-07-02"), (3, 3, 99, "2024-07-02"), (4, None, None, "2024-07-02"),
                                   (5, 1, 99, "2024-07-02"), (6, 3, 12, "2024-07-02")])
    assert math.isclose(out[1], 3.0)
    assert 0 < out[2] < 3.0  # the item sells elsewhere, but this store went without it for a month
    assert out[3] == 0.0 and out[4] == 0.0
    assert 0 < out[5] < 3.0 and math.isclose(out[6], 3.0)


def test_days_without_a_sale_lower_the_forecast(spark):
    daily = [(1, 10, f"2024-06-{d:02d}", 3.0) for d in range(1, 31)]
    some = [(1, 11, f"2024-06-{d:02d}", 3.0) for d in range(1, 31, 3)]
    out = _forecast(spark, daily + some, [(1, 1, 10, "2024-07-02"), (2, 1, 11, "2024-07-02")])
    assert out[2] < 0.5 * out[1]


def test_a_pair_last_sold_two_years_ago_still_counts(spark):
    sales = [(1, 10, "2022-07-01", 50.0), (2, 10, "2024-06-30", 1.0), (3, 10, "2024-06-30", 1.0), (3, 11, "2022-07-01", 1.0)]
    out = _forecast(spark, sales, [(1, 1, 10, "2024-07-02"), (2, 4, 10, "2024-07-02")])
    assert out[1] > out[2] > 0


def test_holidays_change_the_forecast_by_family(spark):
    sales = [(1, 10, f"2024-06-{d:02d}", 9.0 if d in (5, 15) else 1.0) for d in range(1, 31)]
    out = _forecast(spark, sales, [(1, 1, 10, "2024-07-02"), (2, 1, 10, "2024-07-04")], ["2024-06-05", "2024-06-15", "2024-07-04"])
    assert out[2] > 1.1 * out[1] > 0


def test_accuracy_by_family_adds_up_to_the_overall_holdout(spark, data_dir):
    star = Star(spark, os.path.join(data_dir, "sf0.01"))
    overall = forecast.holdout_unit_sales(star.sales, star.dim_items, star.staged_holidays, "2024-06-15", "2024-06-30").first()
    families = forecast.holdout_unit_sales_by_family(star.sales, star.dim_items, star.staged_holidays, "2024-06-15", "2024-06-30").collect()
    assert sum(r.ROWS for r in families) == overall.ROWS
    mse = sum(r.MODEL_RMSLE ** 2 * r.ROWS for r in families) / overall.ROWS
    assert math.isclose(mse, overall.MODEL_RMSLE ** 2, rel_tol=1e-9)
