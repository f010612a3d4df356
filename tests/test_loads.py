"""Audited loads: process log, upserts across runs, failures and reloads."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from retail_mart import config
from retail_mart.plans import loads
from retail_mart.plans.audit import step_summary

T0, T1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1)


def _docs(spark, docs):
    return spark.createDataFrame(docs, "file_name string, file_time timestamp, doc string")


def test_store_load_upserts_and_logs(spark, scratch_dir):
    wh = loads.Warehouse(spark, scratch_dir)
    first = _docs(spark, [("s1.json", T0, '[{"store_nbr": "1", "city": "a", "cluster": "c-1"},'
                                          ' {"store_nbr": "2", "city": "b"}]')])
    second = _docs(spark, [("s2.json", T1, '[{"store_nbr": "#2", "city": "B2", "cluster": 7}]')])
    loads.load_stores_json(wh, first, "job-1")
    dim = loads.load_stores_json(wh, second, "job-2")
    assert sorted(tuple(r) for r in dim.collect()) == [(1, "A", None, None, 1), (2, "B2", None, None, 7)]
    again = loads.load_stores_json(wh, second, "job-3")
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in dim.collect())
    summary = {(r.JOB_ID, r.STEP): (r.STATUS, r.ROW_COUNT) for r in step_summary(wh.log.read()).collect()}
    assert summary[("job-1", "stage_tmp_stores")] == ("SUCCEEDED", 2)
    assert summary[("job-2", "target_dim_stores")] == ("SUCCEEDED", 2)
    staged = spark.read.parquet(wh.stage_path("TMP_STORES"))
    assert staged.where(F.col("JOB_ID") == "job-2").count() == 1


def test_failed_step_is_logged_and_previous_version_stays(spark, scratch_dir):
    wh = loads.Warehouse(spark, scratch_dir)
    good = _docs(spark, [("s1.json", T0, '[{"store_nbr": "1", "city": "a"}]')])
    loads.load_stores_json(wh, good, "ok")
    broken = spark.createDataFrame([("x", T1, "[]")], "file_name string, file_time timestamp, wrong string")
    with pytest.raises(Exception):
        loads.load_stores_json(wh, broken, "bad")
    statuses = {(r.JOB_ID, r.STEP, r.STATUS) for r in wh.log.read().collect()}
    assert ("bad", "stage_tmp_stores", "FAILED") in statuses
    dim = wh.read_table("DIM_STORES").select("STORE_KEY", "CITY", "SOURCE_FILE", "JOB_ID")
    assert [tuple(r) for r in dim.collect()] == [(1, "A", "s1.json", "ok")]


def test_transactions_upsert_and_unknown_store(spark, scratch_dir):
    wh = loads.Warehouse(spark, scratch_dir)
    loads.load_stores_json(wh, _docs(spark, [("s.json", T0, '[{"store_nbr": "1"}]')]))
    rows = [("2020-01-01", "1", "10", "t1.csv", T0), ("2020-01-01", "1", "12 tx", "t1-fix.csv", T1),
            ("2020-01-02", "9", "5", "t1.csv", T0), ("bad", "1", "5", "t1.csv", T0),
            ("2018-05-05", "1", "", "t1.csv", T0)]
    traffic = spark.createDataFrame(rows, "date string, store_nbr string, transactions string, file_name string, "
                                          "file_time timestamp")
    fact = loads.load_transactions(wh, traffic)
    got = sorted(tuple(r) for r in fact.collect())
    d = dt.date
    assert got == [(d(2018, 5, 5), 1, -1, 1, None), (d(2020, 1, 1), 1, 20200101, 1, 12),
                   (d(2020, 1, 2), 9, 20200102, -1, 5)]
    reloaded = sorted(tuple(r) for r in loads.load_transactions(wh, traffic).collect())
    assert reloaded == got


def test_export_mart_through_a_connector(spark, scratch_dir):
    from retail_mart.plans import export

    wh = loads.Warehouse(spark, f"{scratch_dir}/wh")
    loads.load_stores_json(wh, _docs(spark, [("s.json", T0, '[{"store_nbr": "1"}, {"store_nbr": "2"}]')]))
    target = f"{scratch_dir}/exported"
    out = export.export_mart(wh, "parquet", lambda name: {"path": f"{target}/{name}"})
    assert [tuple(r) for r in out.collect()] == [("DIM_STORES", 2)]
    assert spark.read.parquet(f"{target}/DIM_STORES").count() == 2


def test_connector_settings_come_from_the_session(spark, scratch_dir):
    from retail_mart.plans import export

    fmt, options_for = export.connector_from_session(spark, scratch_dir)
    assert fmt == "parquet" and options_for("DIM_ITEMS")["path"] == f"{scratch_dir}/DIM_ITEMS"
    spark.conf.set("retail_mart.export.format", "jdbc")
    spark.conf.set("retail_mart.export.option.url", "jdbc:example://made-up-host/db")  # made-up address
    try:
        fmt, options_for = export.connector_from_session(spark, scratch_dir)
        assert fmt == "jdbc" and options_for("DIM_ITEMS") == {"url": "jdbc:example://made-up-host/db"}
    finally:
        spark.conf.unset("retail_mart.export.format")
        spark.conf.unset("retail_mart.export.option.url")


def test_stage_overwrite_replaces_what_a_plain_read_gives(spark, scratch_dir):
    wh = loads.Warehouse(spark, scratch_dir)
    rows = spark.createDataFrame([("1", "a", "b", "c", "1"), ("2", "d", "e", "f", "2")],
                                 "store_nbr string, city string, state string, type string, cluster string")
    loads.load_stores_csv(wh, rows, "csv-1")
    loads.load_stores_json(wh, _docs(spark, [("s.json", T0, '[{"store_nbr": "9"}]')]), "json-1")
    loads.load_stores_csv(wh, rows.limit(1), "csv-2")
    loads.load_stores_json(wh, _docs(spark, [("t.json", T1, '[{"store_nbr": "8"}]')]), "json-2")
    current = {r.JOB_ID for r in wh.read_stage_table("TMP_STORES").select("JOB_ID").distinct().collect()}
    assert current == {"csv-2", "json-2"}
    plain = spark.read.parquet(wh.stage_path("TMP_STORES"))
    assert sorted((r.JOB_ID, r.STORE_NBR) for r in plain.collect()) == [("csv-2", 1), ("json-2", 8)]


def test_older_delivery_loaded_later_does_not_replace_newer_rows(spark, scratch_dir):
    wh = loads.Warehouse(spark, scratch_dir)
    newer = _docs(spark, [("s2.json", T1, '[{"store_nbr": "1", "city": "new"}]')])
    older = _docs(spark, [("s1.json", T0, '[{"store_nbr": "1", "city": "old"}, {"store_nbr": "2", "city": "b"}]')])
    loads.load_stores_json(wh, newer, "first")
    dim = loads.load_stores_json(wh, older, "backfill")
    assert sorted((r.STORE_KEY, r.CITY) for r in dim.collect()) == [(1, "New"), (2, "B")]
    again = loads.load_stores_json(wh, newer, "reload")
    assert sorted((r.STORE_KEY, r.CITY) for r in again.collect()) == [(1, "New"), (2, "B")]
    jobs = {r.STORE_KEY: r.JOB_ID for r in wh.read_table("DIM_STORES").collect()}
    assert jobs == {1: "reload", 2: "backfill"}


def test_versions_follow_commit_order_under_a_fixed_clock(spark, scratch_dir):
    def fixed():
        return dt.datetime(2024, 1, 1)

    wh = loads.Warehouse(spark, scratch_dir, clock=fixed)
    for i in range(3):
        loads.load_stores_json(wh, _docs(spark, [(f"s{i}.json", T0 + dt.timedelta(days=i),
                                                  f'[{{"store_nbr": "1", "city": "v{i}"}}]')]), f"job-{i}")
    assert [r.CITY for r in wh.read_table("DIM_STORES").collect()] == ["V2"]


def test_run_all_loads_row_counts_match_the_jobs(spark, data_dir):
    from retail_mart import jobs

    folder = f"{data_dir}/sf0.001"
    log = jobs.run_all_loads(spark, folder).collect()
    assert len(log) == 12 and all(r.STATUS == "SUCCEEDED" and r.STARTED_AT <= r.ENDED_AT for r in log)
    assert len({r.JOB_ID for r in log}) == 7
    by_step = {}
    for r in log:
        by_step.setdefault(r.STEP, []).append(r.ROW_COUNT)
    expected = {
        "stage_tmp_stores": sorted([jobs.load_stores_csv(spark, folder).count(),
                                    jobs.stage_stores_json(spark, folder).count()]),
        "target_dim_stores": [jobs.load_stores_json(spark, folder).count()],
        "stage_tmp_items": [jobs.stage_items(spark, folder).count()],
        "target_dim_items": [jobs.load_items(spark, folder).count()],
        "stage_tmp_holidays_events": [jobs.stage_holidays(spark, folder).count()],
        "target_dim_date": [jobs.load_holidays(spark, folder).count()],
        "stage_tmp_events": sorted([jobs.load_events(spark, folder).count(),
                                    jobs.stage_train_events(spark, folder).count()]),
        "stage_tmp_transactions": [jobs.stage_transactions(spark, folder).count()],
        "target_fact_transactions": [jobs.load_transactions(spark, folder).count()],
        "target_fact_events": [jobs.load_train_events(spark, folder).count()],
    }
    assert {k: sorted(v) for k, v in by_step.items()} == expected


def test_a_repeated_export_leaves_the_same_rows(spark, scratch_dir):
    from retail_mart.plans import export

    wh = loads.Warehouse(spark, f"{scratch_dir}/wh")
    lines = spark.createDataFrame([("f", "2024-01-01", 1, "item_nbr,family,class,perishable"), ("f", "2024-01-01", 2, "7,BREAD,2,1")],
                                  "file_name string, file_time string, line_no int, line string")
    loads.load_items(wh, lines.withColumn("file_time", lines.file_time.cast("timestamp")), "job-1")
    for _ in range(2):
        export.export_mart(wh, "parquet", lambda name: {"path": f"{scratch_dir}/exported/{name}"})
    written = spark.read.parquet(f"{scratch_dir}/exported/{config.DIM_ITEMS}")
    assert written.count() == 1 and not {"JOB_ID", "SOURCE_TIME", "SOURCE_FILE", "LOADED_AT"} & set(written.columns)


def test_job_id_stamp_marks_all_rows_with_one_new_id(spark, data_dir):
    from retail_mart import jobs

    folder = os.path.join(data_dir, "odd")
    first, second = (jobs.job_id_stamp(spark, folder) for _ in range(2))
    ids = [{r.JOB_ID for r in df.select("JOB_ID").collect()} for df in (first, second)]
    assert [len(i) for i in ids] == [1, 1] and ids[0] != ids[1]
    assert sorted(map(repr, first.drop("JOB_ID").collect())) == sorted(map(repr, second.drop("JOB_ID").collect()))
    assert first.count() == jobs.stage_items(spark, folder).count()


TRAIN = "id string, date string, store_nbr string, item_nbr string, unit_sales string, onpromotion string, file_name string, file_time timestamp"


def test_a_second_full_sales_load_replaces_stage_and_fact(spark, scratch_dir):
    wh = loads.Warehouse(spark, scratch_dir)
    for sale, job in (("1", "first"), ("2", "second")):
        fact = loads.load_train_events(wh, spark.createDataFrame([(sale, "2024-01-01", "1", "7", "2", "True", "a.csv", T0)], TRAIN), job)
        assert [r.ID for r in fact.collect()] == [int(sale)]
    assert [r.ID for r in spark.read.parquet(wh.stage_path("TMP_ALL_EVENTS")).collect()] == [2]


def test_a_failed_full_load_leaves_the_earlier_stage_and_fact(spark, scratch_dir, monkeypatch):
    wh = loads.Warehouse(spark, scratch_dir)
    rows = spark.createDataFrame([("1", "2024-01-01", "1", "7", "2", "True", "a.csv", T0)], TRAIN)
    loads.load_train_events(wh, rows, "good")

    def stop(*_, **__):
        raise RuntimeError("made-up stop before the fact is written")

    monkeypatch.setattr(loads.SalesFact, "write", stop)
    with pytest.raises(RuntimeError):
        loads.load_train_events(wh, rows.limit(0), "bad")
    assert [r.ID for r in wh.sales.read().collect()] == [1]
    assert wh.read_stage_table("TMP_ALL_EVENTS").count() == 0


def test_reports_and_exports_read_the_loaded_mart(spark, scratch_dir, data_dir):
    from retail_mart import jobs
    from retail_mart.plans import export, reports
    from retail_mart.plans.star import LoadedStar
    from retail_mart.sources import read_feed

    folder = os.path.join(data_dir, "odd")
    wh = loads.Warehouse(spark, f"{scratch_dir}/wh")
    star = LoadedStar(wh)
    with pytest.raises(LookupError):
        star.dim_stores
    loads.run_all_loads(wh, lambda name: read_feed(spark, folder, name))
    found = reports.daily_sales_by_store(star.sales)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, jobs.daily_sales_by_store(spark, folder).collect()))
    written = {r.TABLE_NAME: r.ROWS_WRITTEN for r in export.export_mart(
        wh, "parquet", lambda name: {"path": f"{scratch_dir}/exported/{name}"}).collect()}
    assert written["FACT_EVENTS"] == star.fact_sales.count() == read_feed(spark, folder, "train_rows").count()
