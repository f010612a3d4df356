"""Every job with reference SQL returns the same rows as the SQL does on DuckDB."""

from __future__ import annotations

import os

import pytest

from compare import diff, duckdb_rows
from retail_mart import jobs
from retail_mart.plans.reference_sql import REFERENCE_SQL

FOLDERS = ["sf0.001", "odd"]

# Names under which some jobs are also known.
ALIASES = {
    "stage_all_events": jobs.stage_train_events,
    "dim_stores_load": jobs.load_stores_json,
    "dim_items_load": jobs.load_items,
    "dim_date_load": jobs.load_holidays,
    "fact_events_load": jobs.load_train_events,
    "fact_transactions_load": jobs.load_transactions,
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{folder} not present")
    df = (ALIASES.get(name) or getattr(jobs, name))(spark, path)
    cols, expected = duckdb_rows(path, REFERENCE_SQL[name])
    assert [c.upper() for c in df.columns] == [c.upper() for c in cols]
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem


TYPING_HEAVY = ["stage_train_events", "stage_items", "load_stores_csv", "stage_transactions", "current_train_rows",
                "quarantine_train_rows", "stage_holidays", "daily_sales_by_store"]


@pytest.mark.parametrize("name", TYPING_HEAVY)
def test_job_matches_reference_sql_with_ansi_off(spark, data_dir, name):
    path = os.path.join(data_dir, "odd")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        rows = [tuple(r) for r in getattr(jobs, name)(spark, path).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    _, expected = duckdb_rows(path, REFERENCE_SQL[name])
    problem = diff(rows, expected)
    assert not problem, problem
