"""Different items over any period from daily summaries, against exact counts, and their upkeep."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retail_mart import jobs
from retail_mart.plans import item_summaries as summaries
from retail_mart.plans.loads import Warehouse, load_train_events
from retail_mart.plans.star import Star

TRAIN = "id string, date string, store_nbr string, item_nbr string, unit_sales string, onpromotion string, file_name string, file_time timestamp"


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_estimates_lie_near_exact_counts(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    star = Star(spark, folder)
    days = summaries.month_ends(spark, "2019-01-01", "2024-06-30", [7, 28, 91, 364])
    sales = star.sales.join(star.dim_stores.select(F.col("STORE_KEY").alias("STORE_NBR"), "STATE"), "STORE_NBR", "left")
    exact = sales.join(days, F.col("DATE").between(F.date_sub("TO_DATE", F.col("DAYS") - 1), F.col("TO_DATE")))
    exact = {(r.STATE, r.TO_DATE, r.DAYS): r.n for r in exact.groupBy("STATE", "TO_DATE", "DAYS").agg(F.countDistinct("ITEM_KEY").alias("n")).collect()}
    found = {(r.STATE, r.TO_DATE, r.DAYS): r.ITEMS_APPROX for r in jobs.distinct_items_any_period(spark, folder).collect()}
    assert found.keys() == exact.keys() and len({to for _, to, _ in found}) == 66
    assert all(abs(found[k] - n) <= (2 if n <= 100 else 0.1 * n) for k, n in exact.items())


def test_a_refresh_renews_touched_store_days_only(spark, scratch_dir):
    """Made-up sales: a correction moves sale 2 to another store."""
    wh = Warehouse(spark, scratch_dir)

    def staged(rows: list[tuple], day: int):
        return spark.createDataFrame([(r[0], r[1], r[2], r[3], "1", None, f"{day}.csv", dt.datetime(2024, 2, day)) for r in rows], TRAIN)

    def items() -> dict[tuple, int]:
        rows = summaries.read_summaries(wh).select("DATE", "STORE_NBR", F.hll_sketch_estimate("ITEMS").alias("n")).collect()
        return {(r.DATE.day, r.STORE_NBR): r.n for r in rows}

    assert summaries.refresh_summaries(wh, "none") == 0 and items() == {}
    load_train_events(wh, staged([("1", "2024-01-01", "1", "7"), ("2", "2024-01-02", "1", "7"), ("3", "2024-01-03", "1", "7")], 1))
    assert summaries.refresh_summaries(wh, "first") == 3
    assert items() == {(1, 1): 1, (2, 1): 1, (3, 1): 1}

    from retail_mart.plans.staging import stage_train_events
    keys = spark.createDataFrame([], "STORE_KEY int"), spark.createDataFrame([], "ITEM_KEY int")
    wh.sales.write(stage_train_events(staged([("2", "2024-01-02", "5", "7"), ("4", "2024-01-01", "1", "8")], 2)), *keys, "more", "append")
    assert summaries.refresh_summaries(wh, "second") == 3
    assert items() == {(1, 1): 2, (2, 5): 1, (3, 1): 1}
    assert summaries.refresh_summaries(wh, "third") == 0
