"""Laws the jobs promise: uniqueness, independence from row order and copies, idempotent reloads."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from retail_mart import jobs
from retail_mart.plans import loads, mart
from retail_mart.sources import read_feed


def test_current_rows_ignore_order_and_exact_copies(spark, data_dir):
    train = read_feed(spark, os.path.join(data_dir, "sf0.001"), "train_rows")
    base = sorted(map(tuple, mart.current_train_rows(train).collect()), key=repr)
    copies = train.union(train.sample(fraction=0.3, seed=5)).repartition(7).orderBy(F.rand(3))
    again = sorted(map(tuple, mart.current_train_rows(copies).collect()), key=repr)
    assert base == again
    assert len({r[0] for r in base}) == len(base)


def test_calendar_has_one_row_per_day(spark, data_dir):
    dim = jobs.load_holidays(spark, os.path.join(data_dir, "sf0.001"))
    days = (dt.date(2024, 7, 16) - dt.date(2019, 1, 1)).days + 1
    assert dim.count() == days == dim.select("DATE_KEY").distinct().count()


def test_item_keys_unique_positive_and_reload_stable(spark, data_dir, scratch_dir):
    lines = read_feed(spark, os.path.join(data_dir, "sf0.01"), "item_lines")
    wh = loads.Warehouse(spark, scratch_dir)
    first = sorted(map(tuple, loads.load_items(wh, lines).collect()), key=repr)
    keys = [r[0] for r in first]
    assert len(keys) == len(set(keys)) and min(keys) > 0
    assert sorted(map(tuple, loads.load_items(wh, lines).collect()), key=repr) == first


def test_sales_fact_keeps_every_staged_row(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    assert jobs.load_train_events(spark, folder).count() == jobs.stage_train_events(spark, folder).count()
