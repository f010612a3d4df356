"""Small daily summaries of the items sold, to count different items over any stores and days.

A summary is a sketch: a few bytes for a quiet store-day, some KB at most, and summaries of
several days or stores merge into one. So the number of different items over any period
follows from stored summaries, without reading sales again. Counts are estimates: exact for
small numbers, with a relative standard error of 1.2% for large ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart.operators import latest_per_key
from retail_mart.plans import mart
from retail_mart.plans.loads import Warehouse

#: Base-2 logarithm of a sketch's slots.
SLOTS_LOG = 13
ITEM_SUMMARIES = "ITEM_SUMMARIES"
SUMMARY_SCHEMA = "DATE date, STORE_NBR int, ITEMS binary"


def daily_summaries(sales: DataFrame) -> DataFrame:
    """One summary (DATE, STORE_NBR, ITEMS) for each store and day with sales rows."""
    return sales.groupBy("DATE", "STORE_NBR").agg(F.hll_sketch_agg("ITEM_KEY", F.lit(SLOTS_LOG)).alias("ITEMS"))


def month_ends(spark: SparkSession, start: str, end: str, days: list[int]) -> DataFrame:
    """Periods (TO_DATE, DAYS) of each length that end with each month from `start` to `end`."""
    months = F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("interval 1 month")))
    return spark.range(1).select(months.alias("m")).select(
        F.last_day("m").alias("TO_DATE"), F.explode(F.array(*map(F.lit, days))).alias("DAYS"))


def distinct_items(summaries: DataFrame, stores: DataFrame, periods: DataFrame) -> DataFrame:
    """How many different items the stores of each state sold in each period (STATE, TO_DATE, DAYS, ITEMS_APPROX).

    `periods` holds (TO_DATE, DAYS): the DAYS calendar days that end on TO_DATE. Stores without a
    known state form a null group; periods without sales have no row. Summaries merge by state
    and day first, so each store's is read once however many periods overlap.
    """
    states = summaries.join(stores.select(F.col("STORE_KEY").alias("STORE_NBR"), "STATE"), "STORE_NBR", "left")
    by_day = states.groupBy("STATE", "DATE").agg(F.hll_union_agg("ITEMS").alias("ITEMS"))
    days = periods.select("TO_DATE", "DAYS", F.explode(F.sequence(F.date_sub("TO_DATE", F.col("DAYS") - 1), "TO_DATE")).alias("DATE"))
    merged = by_day.join(days, "DATE").groupBy("STATE", "TO_DATE", "DAYS").agg(F.hll_union_agg("ITEMS").alias("ITEMS"))
    return merged.select("STATE", "TO_DATE", "DAYS", F.hll_sketch_estimate("ITEMS").alias("ITEMS_APPROX"))


def read_summaries(wh: Warehouse) -> DataFrame:
    """The stored summaries, each store-day as last renewed."""
    stored = wh.run_table("mart", ITEM_SUMMARIES).read()
    if stored is None:
        return wh.spark.createDataFrame([], SUMMARY_SCHEMA)
    return latest_per_key(stored.drop("JOB_ID"), ["DATE", "STORE_NBR"], ["RENEWED"]).where("ITEMS is not null").drop("RENEWED")


def refresh_summaries(wh: Warehouse, job_id: str) -> int:
    """Renew the summaries of store-days that sales loaded since the last refresh touch; returns how many.

    A correction can move a sale to another day or store, so the store-days of all versions of
    its id count as touched; one that has no sales left gets an empty summary. If the sales fact was
    replaced, all summaries are.
    """
    table, sales = wh.run_table("mart", ITEM_SUMMARIES), wh.sales
    runs, last = sales.table.runs(), max((int(run.SOURCE) for run in table.runs()), default=0)
    if not runs or runs[-1].SEQ <= last:
        return 0
    versions, mode = sales.read(), "overwrite"
    if runs[0].SEQ <= last:
        mode = "append"
        keys = ["DATE", "STORE_NBR"]
        new_ids = sales.added_since(last).select("ID").distinct()
        touched = versions.join(new_ids, "ID", "left_semi").select(*keys).na.drop().distinct()
        there = versions.join(touched, keys, "left_semi").select("ID").distinct()
        current = mart.sales_rows(mart.current_fact_rows(versions.join(there, "ID", "left_semi")))
        renewed = touched.join(daily_summaries(current), keys, "left")
    else:
        renewed = daily_summaries(mart.sales_rows(mart.current_fact_rows(versions)))
    return table.write(renewed.withColumn("RENEWED", F.lit(runs[-1].SEQ)), job_id, mode, source=str(runs[-1].SEQ))
