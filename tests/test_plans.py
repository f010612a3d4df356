"""Physical plan shapes: built-in expressions only, and no shuffle where none is needed."""

from __future__ import annotations

import os

import pytest

from retail_mart import jobs


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


NARROW = ["stage_transactions", "stage_train_events", "stage_events", "stage_stores_csv", "parse_item_lines",
          "stage_items", "quarantine_item_lines", "quarantine_train_rows", "parse_store_docs", "stage_stores_json"]


@pytest.mark.parametrize("name", NARROW)
def test_stage_pipelines_do_not_shuffle(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan


def test_holiday_stage_shuffles_once_on_the_date(spark, data_dir):
    plan = _plan(jobs.stage_holidays(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1


def test_star_report_uses_broadcast_lookups_and_no_python(spark, data_dir):
    plan = _plan(jobs.sales_by_state_family_holiday(spark, os.path.join(data_dir, "sf0.01")))
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan and "EvalPython" not in plan


@pytest.mark.parametrize("name", ["daily_sales_by_store", "current_train_rows", "forecast_unit_sales",
                                  "weekly_sales_rollup", "rolling_7day_item_sales", "resent_files"])
def test_reports_run_without_python_evaluation(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


@pytest.mark.parametrize("name", [
    "train_file_manifest",
    "promo_lift_by_family",
    "perishable_sales_share_by_store",
    "weekly_sales_rollup",
    "sales_by_cluster_week",
    "returns_by_store_month",
    "monthly_growth_by_store",
    "like_for_like_growth",
    "top_stores_per_state",
    "promo_response_by_store",
    "item_sales_rank_in_family",
    "approx_sales_quantiles_by_family",
    "late_row_impact_by_month",
    "current_train_rows",
])
def test_sales_are_not_gathered_in_memory_where_they_are_read(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))).split("Initial Plan")[0]
    assert "REPARTITION_BY_NUM" in plan
    assert "Aggregate" not in plan.split("REPARTITION_BY_NUM")[1].split("Scan parquet")[0]
