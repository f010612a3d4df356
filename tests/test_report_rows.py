"""Reports on a small invented star schema, with expected rows worked out by hand.

Store 3 and item 99 have no dimension row, store 2 no city or type, item 12 no perishable flag,
and 5 March is missing from the calendar.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import pytest

from compare import diff
from retail_mart.plans import quality, reports

SALES = [
    (1, 10, "2024-01-01", "5", True),
    (1, 10, "2024-01-01", "1", False),
    (1, 11, "2024-01-01", "2", None),
    (1, 10, "2024-01-07", "4", False),
    (1, 10, "2024-01-08", "-2", False),
    (1, 11, "2024-03-05", "10", True),
    (2, 10, "2024-01-01", "3", False),
    (2, 12, "2024-02-01", "6", True),
    (2, 12, "2024-02-29", "0", False),
    (3, 99, "2024-01-02", "7", None),
]
STORES = [(1, "Quito", "Pichincha", "A", 13), (2, None, "Pichincha", None, 4), (4, "Cuenca", None, "B", None)]
ITEMS = [(10, "DAIRY", True), (11, "DAIRY", False), (12, "BREAD", None)]
CALENDAR = [("2024-01-01", True), ("2024-01-02", False), ("2024-01-07", False), ("2024-01-08", False), ("2024-02-01", False), ("2024-02-29", False)]
COUNTS = [
    ("2024-01-01", 1, 4), ("2024-01-02", 1, 3), ("2024-01-07", 1, 0), ("2024-01-08", 1, None), ("2024-01-10", 1, 5),
    ("2024-01-01", 2, 2), ("2024-02-01", 2, 3), ("2024-01-02", 3, 7), ("2024-01-05", 9, 1),
]
HOLIDAYS = [
    ("2024-01-01", "Holiday", "National", "Ecuador", "New Year"),
    ("2024-01-07", "Event", "Regional", " pichincha ", "Fair"),
    ("2024-01-08", "Bridge", "Local", "QUITO", "Bridge day"),
    ("2024-01-02", "Additional", "Local", "Cuenca", "City day"),
    ("2024-01-09", "Holiday", "Elsewhere", "Quito", "Unknown scope"),
    (None, "Holiday", "National", "Ecuador", "No date"),
]
SALES_SCHEMA = "STORE_NBR int, ITEM_KEY int, DATE date, UNIT_SALES decimal(18,3), ONPROMOTION boolean"
EVENTS_SCHEMA = "ID int, DATE date, STORE_NBR int, ITEM_KEY int, PROMO boolean"


def typed(value, kind: str):
    """A value as the column type wants it, so that rows can be written as plain text and numbers."""
    if value is None:
        return None
    if kind == "date":
        return dt.date.fromisoformat(value)
    return Decimal(value) if kind.startswith("decimal") else float(value) if kind == "double" else value


def frame(spark, rows, schema):
    kinds = [field.split()[1] for field in schema.split(", ")]
    return spark.createDataFrame([tuple(map(typed, row, kinds)) for row in rows], schema)


def check(found, expected) -> None:
    kinds = [kind for _, kind in found.dtypes]
    assert all(len(row) == len(kinds) for row in expected)
    assert diff(found.collect(), [tuple(map(typed, row, kinds)) for row in expected]) == ""


@pytest.fixture(scope="module")
def star(spark):
    return SimpleNamespace(
        sales=frame(spark, SALES, SALES_SCHEMA),
        stores=frame(spark, STORES, "STORE_KEY int, CITY string, STATE string, TYPE string, CLUSTER int"),
        items=frame(spark, ITEMS, "ITEM_KEY int, FAMILY string, PERISHABLE boolean"),
        calendar=frame(spark, CALENDAR, "DATE date, IS_HOLIDAY boolean"),
        counts=frame(spark, COUNTS, "DATE date, STORE_NBR int, TRANSACTIONS bigint"),
        holidays=frame(spark, HOLIDAYS, "DATE date, TYPE string, LOCALE string, LOCALE_NAME string, DESCRIPTION string"))


def test_daily_sales_by_store(star):
    check(reports.daily_sales_by_store(star.sales), [
        ("2024-01-01", 1, 8, 2, 3), ("2024-01-07", 1, 4, 1, 1), ("2024-01-08", 1, -2, 1, 1), ("2024-03-05", 1, 10, 1, 1),
        ("2024-01-01", 2, 3, 1, 1), ("2024-02-01", 2, 6, 1, 1), ("2024-02-29", 2, 0, 1, 1), ("2024-01-02", 3, 7, 1, 1)])


def test_sales_by_state_family_holiday(star):
    check(reports.sales_by_state_family_holiday(star.sales, star.stores, star.items, star.calendar), [
        ("Pichincha", "DAIRY", True, 11, 4), ("Pichincha", "DAIRY", False, 12, 3), ("Pichincha", "BREAD", False, 6, 2), (None, None, False, 7, 1)])


def test_cube_tells_unknown_values_from_subtotals(star):
    check(reports.sales_cube_family_promo_holiday(star.sales, star.items, star.calendar), [
        ("DAIRY", True, True, False, False, False, 5, 1), ("DAIRY", False, True, False, False, False, 4, 2),
        ("DAIRY", None, True, False, False, False, 2, 1), ("DAIRY", False, False, False, False, False, 2, 2),
        ("DAIRY", True, False, False, False, False, 10, 1), ("BREAD", True, False, False, False, False, 6, 1),
        ("BREAD", False, False, False, False, False, 0, 1), (None, None, False, False, False, False, 7, 1),
        ("DAIRY", True, None, False, False, True, 15, 2), ("DAIRY", False, None, False, False, True, 6, 4),
        ("DAIRY", None, None, False, False, True, 2, 1), ("BREAD", True, None, False, False, True, 6, 1),
        ("BREAD", False, None, False, False, True, 0, 1), (None, None, None, False, False, True, 7, 1),
        ("DAIRY", None, True, False, True, False, 11, 4), ("DAIRY", None, False, False, True, False, 12, 3),
        ("BREAD", None, False, False, True, False, 6, 2), (None, None, False, False, True, False, 7, 1),
        (None, True, True, True, False, False, 5, 1), (None, False, True, True, False, False, 4, 2), (None, None, True, True, False, False, 2, 1),
        (None, False, False, True, False, False, 2, 3), (None, True, False, True, False, False, 16, 2), (None, None, False, True, False, False, 7, 1),
        ("DAIRY", None, None, False, True, True, 23, 7), ("BREAD", None, None, False, True, True, 6, 2), (None, None, None, False, True, True, 7, 1),
        (None, True, None, True, False, True, 21, 3), (None, False, None, True, False, True, 6, 5), (None, None, None, True, False, True, 9, 2),
        (None, None, True, True, True, False, 11, 4), (None, None, False, True, True, False, 25, 6),
        (None, None, None, True, True, True, 36, 10)])


def test_weekly_rollup_keeps_unmatched_stores(star):
    first = [
        ("store", "Pichincha", "Quito", 1, 12), ("store", "Pichincha", None, 2, 3), ("store", None, None, 3, 7),
        ("city", "Pichincha", "Quito", None, 12), ("city", "Pichincha", None, None, 3), ("city", None, None, None, 7),
        ("state", "Pichincha", None, None, 15), ("state", None, None, None, 7), ("all", None, None, None, 22)]
    rows = [("2024-01-01", *row) for row in first]
    for week, city, store, units in [("2024-01-08", "Quito", 1, -2), ("2024-01-29", None, 2, 6), ("2024-02-26", None, 2, 0), ("2024-03-04", "Quito", 1, 10)]:
        rows += [(week, "store", "Pichincha", city, store, units), (week, "city", "Pichincha", city, None, units),
                 (week, "state", "Pichincha", None, None, units), (week, "all", None, None, None, units)]
    check(reports.weekly_sales_rollup(star.sales, star.stores), rows)


def test_monthly_growth_skips_gaps_and_empty_months(spark, star):
    check(reports.monthly_growth_by_store(star.sales), [
        (1, "2024-01-01", 10, None, None), (1, "2024-03-01", 10, None, None),
        (2, "2024-01-01", 3, None, None), (2, "2024-02-01", 6, 3, 1), (3, "2024-01-01", 7, None, None)])
    from_zero = frame(spark, [(5, 10, "2023-12-05", "0", None), (5, 10, "2024-01-05", "2", None)], SALES_SCHEMA)
    check(reports.monthly_growth_by_store(from_zero), [(5, "2023-12-01", 0, None, None), (5, "2024-01-01", 2, 0, None)])


def test_rolling_week_counts_calendar_days(star):
    check(reports.rolling_7day_item_sales(star.sales), [
        (1, 10, "2024-01-01", 6, 6, 1, 6 / 7), (1, 10, "2024-01-07", 4, 10, 2, 10 / 7), (1, 10, "2024-01-08", -2, 2, 2, 2 / 7),
        (1, 11, "2024-01-01", 2, 2, 1, 2 / 7), (1, 11, "2024-03-05", 10, 10, 1, 10 / 7), (2, 10, "2024-01-01", 3, 3, 1, 3 / 7),
        (2, 12, "2024-02-01", 6, 6, 1, 6 / 7), (2, 12, "2024-02-29", 0, 0, 1, 0), (3, 99, "2024-01-02", 7, 7, 1, 1)])


def test_first_and_last_sale(star):
    check(reports.store_item_first_last_sale(star.sales), [
        (1, 10, "2024-01-01", "2024-01-08", 3, 8), (1, 11, "2024-01-01", "2024-03-05", 2, 65), (2, 10, "2024-01-01", "2024-01-01", 1, 1),
        (2, 12, "2024-02-01", "2024-02-29", 2, 29), (3, 99, "2024-01-02", "2024-01-02", 1, 1)])


def test_returns_have_no_share_without_sales(spark, star):
    check(reports.returns_by_store_month(star.sales), [
        (1, "2024-01-01", 2, 12, 1, 1 / 6), (1, "2024-03-01", 0, 10, 0, 0), (2, "2024-01-01", 0, 3, 0, 0),
        (2, "2024-02-01", 0, 6, 0, 0), (3, "2024-01-01", 0, 7, 0, 0)])
    only_returns = frame(spark, [(5, 10, "2024-01-05", "0", None), (5, 10, "2024-01-06", "-1.5", None)], SALES_SCHEMA)
    check(reports.returns_by_store_month(only_returns), [(5, "2024-01-01", "1.5", 0, 1, None)])


def test_top_items_and_stores_break_ties_by_key(spark, star):
    check(reports.top_items_per_store(star.sales), [(1, 1, 11, 12), (1, 2, 10, 8), (2, 1, 12, 6), (2, 2, 10, 3), (3, 1, 99, 7)])
    check(reports.top_stores_per_state(star.sales, star.stores), [("Pichincha", 1, 1, 20), ("Pichincha", 2, 2, 9)])
    tied = frame(spark, [(2, 21, "2024-01-05", "2", None), (2, 20, "2024-01-05", "2", None), (1, 5, "2024-01-05", "4", None), (4, 5, "2024-01-05", "9", None)], SALES_SCHEMA)
    check(reports.top_items_per_store(tied, 1), [(1, 1, 5, 4), (2, 1, 20, 2), (4, 1, 5, 9)])
    check(reports.top_stores_per_state(tied, star.stores, 1), [("Pichincha", 1, 1, 4)])


def test_item_ranks_leave_no_gap_after_ties(spark, star):
    check(reports.item_sales_rank_in_family(star.sales, star.items), [("DAIRY", 11, 12, 1, 12 / 23), ("DAIRY", 10, 11, 2, 11 / 23), ("BREAD", 12, 6, 1, 1)])
    items = frame(spark, [(key, "EGGS", None) for key in (1, 2, 3)], "ITEM_KEY int, FAMILY string, PERISHABLE boolean")
    tied = frame(spark, [(1, 1, "2024-01-05", "4", None), (1, 2, "2024-01-05", "4", None), (1, 3, "2024-01-05", "2", None)], SALES_SCHEMA)
    check(reports.item_sales_rank_in_family(tied, items), [("EGGS", 1, 4, 1, 0.4), ("EGGS", 2, 4, 1, 0.4), ("EGGS", 3, 2, 2, 0.2)])


def test_shares_and_promotion_averages(star):
    check(reports.perishable_sales_share_by_store(star.sales, star.items), [(1, 2024, 8, 20, 0.4), (2, 2024, 3, 3, 1)])
    check(reports.promo_lift_by_family(star.sales, star.items), [("DAIRY", 7.5, 1.5, 5, 2, 4), ("BREAD", 6, 0, None, 1, 1)])
    check(reports.promo_response_by_store(star.sales), [(1, 7.5, 1, 7.5, 2, 3), (2, 6, 1.5, 4, 1, 2)])


def test_store_days_on_holidays_and_by_type(star):
    check(reports.holiday_vs_normal_sales_by_store(star.sales, star.calendar), [(1, 8, 1, 1, 2), (2, 3, 3, 1, 2), (3, None, 7, 0, 1)])
    check(reports.store_type_cluster_daily_sales(star.sales, star.stores), [("A", 13, 1, 4, 5), (None, 4, 1, 3, 3)])


def test_sales_beside_customer_counts(star):
    baskets = reports.sales_per_transaction(star.sales, star.counts)
    check(baskets, [("2024-01-01", 1, 8, 4, 2), ("2024-01-01", 2, 3, 2, 1.5), ("2024-02-01", 2, 6, 3, 2), ("2024-01-02", 3, 7, 7, 1)])
    check(reports.avg_basket_by_weekday(baskets, star.stores), [("A", 1, 1, 4, 2), (None, 1, 1, 2, 1.5), (None, 4, 1, 3, 2), (None, 2, 1, 7, 1)])
    check(reports.transactions_without_sales(star.sales, star.counts), [
        ("2024-01-02", 1, "transactions_only", 3, None), ("2024-01-10", 1, "transactions_only", 5, None),
        ("2024-01-05", 9, "transactions_only", 1, None), ("2024-03-05", 1, "sales_only", None, 10), ("2024-02-29", 2, "sales_only", None, 0)])


def test_reporting_spans_and_gaps(star):
    check(reports.store_opening_dates(star.sales, star.counts), [
        (1, "2024-01-01", "2024-01-10", "2024-01-01", "2024-03-05"), (2, "2024-01-01", "2024-02-01", "2024-01-01", "2024-02-29"),
        (3, "2024-01-02", "2024-01-02", "2024-01-02", "2024-01-02"), (9, "2024-01-05", "2024-01-05", None, None)])
    check(reports.store_missing_days(star.counts), [(1, "2024-01-03", "2024-01-06", 4), (1, "2024-01-09", "2024-01-09", 1), (2, "2024-01-02", "2024-01-31", 30)])


def test_holidays_reach_the_stores_of_their_place(star):
    applying = reports.store_holidays(star.holidays, star.stores)
    check(applying, [
        *[("2024-01-01", store, "Holiday", "National", "New Year") for store in (1, 2, 4)],
        *[("2024-01-07", store, "Event", "Regional", "Fair") for store in (1, 2)],
        ("2024-01-08", 1, "Bridge", "Local", "Bridge day"), ("2024-01-02", 4, "Additional", "Local", "City day")])
    check(reports.holiday_effect_by_type(star.sales, applying), [
        ("Holiday", 2, 5.5, 5.5 / 5.75), ("Event", 1, 4, 4 / 5.75), ("Bridge", 1, -2, -2 / 5.75), ("none", 4, 5.75, 1)])
    check(reports.holiday_lead_lag_sales(star.sales, star.holidays), [(0, 2, 5.5), (1, 1, 7), (6, 1, 4), (7, 1, -2)])


def test_cluster_shares_of_each_week(star):
    check(reports.sales_by_cluster_week(star.sales, star.stores), [
        ("2024-01-01", 13, 12, 12 / 22), ("2024-01-01", 4, 3, 3 / 22), ("2024-01-01", None, 7, 7 / 22), ("2024-01-08", 13, -2, 1),
        ("2024-01-29", 4, 6, 1), ("2024-02-26", 4, 0, None), ("2024-03-04", 13, 10, 1)])


def test_fact_rows_without_a_dimension_row(spark):
    facts = frame(spark, [("2024-01-01", 1, 1, 1, "10", 10), (None, -1, 5, -1, "010", 10), ("2030-01-01", -1, 5, -1, None, -1)],
                  "DATE date, DATE_KEY int, STORE_NBR int, STORE_KEY int, ITEM_NBR string, ITEM_KEY int")
    check(quality.orphan_fact_keys(facts), [("date", None, 1), ("date", "2030-01-01", 1), ("store", "5", 2), ("item", None, 1)])


def test_rows_to_forecast(spark, star):
    day = "2024-07-01"
    events = frame(spark, [(1, day, 1, 10, True), (2, day, 3, 10, False), (3, day, None, 10, None), (4, day, 1, 99, None), (5, None, 3, None, True), (6, day, 4, 10, None)], EVENTS_SCHEMA)
    check(quality.events_unknown_keys(events, star.stores, star.items), [
        (2, day, 3, 10, False, True), (3, day, None, 10, False, True), (4, day, 1, 99, True, False), (5, None, 3, None, False, False)])
    check(quality.event_promo_share_by_store_day(events), [(day, 1, 2, 1, 1, 1), (day, 3, 1, 0, 0, 0), (day, 4, 1, 0, 1, None)])


def test_traffic_far_from_the_weekday_norm(spark):
    mondays = [("2024-01-01", 1, 100), ("2024-01-08", 1, 100), ("2024-01-15", 1, 1000), ("2024-01-22", 1, 30), ("2024-01-29", 1, 300), ("2024-02-05", 1, None)]
    counts = frame(spark, [*mondays, ("2024-01-02", 1, 5), ("2024-01-01", 2, 0), ("2024-01-08", 2, 0), ("2024-01-15", 2, 9)], "DATE date, STORE_NBR int, TRANSACTIONS bigint")
    check(quality.traffic_anomalies(counts), [("2024-01-15", 1, 1000, 100, 10), ("2024-01-22", 1, 30, 100, 0.3)])
