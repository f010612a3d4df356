"""Deduplication, upsert, change detection, sampling and re-sent file detection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from retail_mart.operators import attribute_changes, bernoulli_sample, latest_per_key, run_tables, sink_append, top1_per_key, upsert
from retail_mart.plans import quality

T0, T1, T2 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))


def test_latest_per_key_ignores_order_and_copies(spark):
    rows = [(1, T0, "a", "x"), (1, T1, "b", "y"), (1, T1, "b", "y"), (2, T0, "c", None), (2, T0, "c", "z")]
    df = spark.createDataFrame(rows, "k int, t timestamp, f string, v string")
    a = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["t", "f"]).collect())
    b = sorted(tuple(r) for r in latest_per_key(df.union(df).repartition(5), ["k"], ["t", "f"]).collect())
    assert a == b == [(1, T1, "b", "y"), (2, T0, "c", "z")]


def test_top1_per_key_groups_nulls(spark):
    df = spark.createDataFrame([(None, 2), (None, 1), (1, 5)], "k int, r int")
    out = sorted(top1_per_key(df, ["k"], [F.col("r")]).collect(), key=repr)
    assert [tuple(r) for r in out] == [(1, 5), (None, 1)]


def test_upsert_incoming_wins_and_null_keys_skipped(spark):
    current = spark.createDataFrame([(1, "old"), (2, "keep")], "k int, v string")
    incoming = spark.createDataFrame([(1, "new"), (None, "lost"), (3, "add")], "k int, v string")
    out = sorted(tuple(r) for r in upsert(current, incoming, ["k"]).collect())
    assert out == [(1, "new"), (2, "keep"), (3, "add")]
    again = sorted(tuple(r) for r in upsert(upsert(current, incoming, ["k"]), incoming, ["k"]).collect())
    assert again == out


def test_attribute_changes(spark):
    rows = [
        (1, "f1", T0, "a", 1), (1, "f2", T1, "a", 1), (1, "f3", T2, "b", None),
        (2, "f1", T0, "a", None), (2, "f2", T1, "a", None), (2, "f2", T1, "c", None),
        (3, "f2", T1, "a", 5),
    ]
    df = spark.createDataFrame(rows, "k int, file string, t timestamp, fam string, cls int")
    out = {(r.k, r.FILE_NAME): (r.PREV_FILE_NAME, r.CHANGED)
           for r in attribute_changes(df, "k", "file", "t", [("fam", "family"), ("cls", "class")]).collect()}
    assert out == {(1, "f3"): ("f2", "family,class"), (2, "f2"): ("f1", "family")}


def test_bernoulli_sample_repeatable(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "ID")
    a = {r.ID for r in bernoulli_sample(df, 0.01, 7, ["ID"]).collect()}
    b = {r.ID for r in bernoulli_sample(df.repartition(7), 0.01, 7, ["ID"]).collect()}
    c = {r.ID for r in bernoulli_sample(df, 0.01, 8, ["ID"]).collect()}
    assert a == b and a != c
    assert 200 - 4 * (0.0099 * 20000) ** 0.5 - 2 <= len(a) <= 200 + 4 * (0.0099 * 20000) ** 0.5 + 2


def _train(spark, rows):
    schema = ("id string, date string, store_nbr string, item_nbr string, unit_sales string, onpromotion string, "
              "file_name string, file_time timestamp")
    return spark.createDataFrame(rows, schema)


def test_resent_files_exact(spark):
    base = [("1", "2024-01-01", "1", "10", "1.0", None), ("2", "2024-01-01", "1", "11", None, "True")]
    rows = [r + ("a", T0) for r in base] + [r + ("b", T1) for r in reversed(base)]
    rows += [base[0] + ("c", T2), base[0] + ("c", T2)]
    rows += [("1", "2024-01-01", "1", "10", "1.0", "") + ("d", T2), base[1] + ("d", T2)]
    out = {(r.RESENT, r.ORIGINAL, r.ROWS) for r in quality.resent_files(_train(spark, rows)).collect()}
    assert out == {("b", "a", 2)}


def test_latest_per_key_deals_rows_by_key_first_where_copies_are_few(spark):
    rows = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (None, 1, "d")], "k int, t int, f string")
    latest = latest_per_key(rows, ["k"], ["t"], few_copies=True)
    assert sorted(latest.collect(), key=str) == sorted(latest_per_key(rows, ["k"], ["t"]).collect(), key=str)
    assert latest._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange hash") == 1


def test_run_table_writes_a_run_without_sorting_by_it(spark, scratch_dir, monkeypatch):
    sorted_by = []

    def write(df, path, partition_by=()):
        sorted_by.append(list(partition_by))
        return sink_append(df, path, partition_by)

    monkeypatch.setattr(run_tables, "sink_append", write)
    table = run_tables.RunTable(spark, scratch_dir, "stage", "T", dt.datetime.now, set)
    jobs = ["a/b=c:100% [made up] é", "plain"]
    for job in jobs:
        assert table.write(spark.range(3), job) == 3
    assert sorted_by == [[], []]
    assert sorted((r.JOB_ID, r.id) for r in table.read().collect()) == [(job, i) for job in jobs for i in range(3)]
    assert table.read_run(jobs[0]).count() == 3
