"""Reports over a materialized star equal reports over the raw feeds."""

from __future__ import annotations

import os

from compare import diff
from retail_mart.plans import reports
from retail_mart.plans.star import Star, materialize


def test_reports_from_materialized_star_match(spark, data_dir, scratch_dir):
    raw = Star(spark, os.path.join(data_dir, "sf0.001"))
    written = materialize(raw, os.path.join(scratch_dir, "star"))
    for build in (
        lambda s: reports.daily_sales_by_store(s.sales),
        lambda s: reports.sales_by_state_family_holiday(s.sales, s.dim_stores, s.dim_items, s.dim_date),
        lambda s: reports.sales_per_transaction(s.sales, s.fact_transactions),
    ):
        a = [tuple(r) for r in build(raw).collect()]
        b = [tuple(r) for r in build(written).collect()]
        assert a and not diff(a, b)
    months = spark.read.parquet(os.path.join(scratch_dir, "star", "current_train")).where("SALE_MONTH = '2024-06'")
    plan = months._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(SALE_MONTH" in plan


def test_stockout_gaps_on_a_daily_seller(spark):
    import datetime as dt

    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(30) if i not in (10, 11, 12, 13, 20)]
    rows = [(1, 10, d, 1.0) for d in days] + [(2, 10, dt.date(2024, 1, 1), 1.0), (2, 10, dt.date(2024, 1, 30), 1.0)]
    sales = spark.createDataFrame(rows, "STORE_NBR int, ITEM_KEY int, DATE date, UNIT_SALES double")
    out = [tuple(r) for r in reports.stockout_gaps(sales).collect()]
    assert out == [(1, 10, dt.date(2024, 1, 11), dt.date(2024, 1, 14), 4)]
