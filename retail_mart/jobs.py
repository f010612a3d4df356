"""Job entry points: each takes a session and a feed folder and returns a DataFrame.

A feed folder holds the raw feed tables (see `retail_mart.sources.tables`).
Analysis jobs derive what they need on the fly (`plans.star.Star`); load jobs
write stage, mart and log tables under the session's shared folder
(`spark.checkpoint.dir`) and return what they wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart import config
from retail_mart import functions as rf
from retail_mart.operators import row_number_by_priority as row_number_by_priority_op
from retail_mart.operators import sink_append as sink_append_op
from retail_mart.operators import sink_connector as sink_connector_op
from retail_mart.operators import sink_overwrite as sink_overwrite_op
from retail_mart.operators import top1_per_key as top1_per_key_op
from retail_mart.plans import comparisons, export, forecast, item_summaries, loads, quality, reports, staging, traffic_shifts
from retail_mart.plans.audit import new_job_id, step_summary
from retail_mart.plans.star import Star
from retail_mart.session import new_run_folder, stored
from retail_mart.sources import read_feed


def _star(spark: SparkSession, folder: str) -> Star:
    return Star(spark, folder)


# Parsing and staging -------------------------------------------------------

def parse_store_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Store JSON documents -> one text row per store object."""
    parsed = staging.parse_store_docs(_star(spark, folder).feed(config.STORE_DOCS))
    return parsed.select("FILE_NAME", "store_nbr", "city", "state", "type", "cluster")


def stage_stores_json(spark: SparkSession, folder: str) -> DataFrame:
    """Store JSON rows cleaned into the stores stage layout."""
    staged = _star(spark, folder).staged_stores
    return staged.select("FILE_NAME", "STORE_NBR", "CITY", "STATE", "TYPE", "CLUSTER")


def parse_item_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Item CSV lines -> four-field text records, malformed lines dropped."""
    parsed = staging.parse_item_lines(_star(spark, folder).feed(config.ITEM_LINES))
    return parsed.select("FILE_NAME", "LINE_NO", "ITEM_NBR", "FAMILY", "CLASS", "PERISHABLE")


def stage_items(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed items cleaned for the items stage (positive keys, digit-only class/flag)."""
    staged = _star(spark, folder).staged_items
    return staged.select("FILE_NAME", "LINE_NO", "ITEM_NBR", "FAMILY", "CLASS", "PERISHABLE")


def quarantine_item_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Item lines the stage rejects, with the reason."""
    return staging.quarantine_item_lines(_star(spark, folder).feed(config.ITEM_LINES))


def stage_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """Best-priority holiday row per date, work days removed."""
    return _star(spark, folder).staged_holidays


def stage_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed daily store transaction rows with digit-only counts."""
    return staging.stage_transactions(_star(spark, folder).feed(config.TRAFFIC_ROWS))


def stage_train_events(spark: SparkSession, folder: str) -> DataFrame:
    """Train rows typed against the six-column schema, sales text untouched."""
    return staging.stage_train_events(_star(spark, folder).feed(config.TRAIN_ROWS))


def quarantine_train_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Train rows with fields that cannot be typed, every failing field named, written to their own table."""
    path = f"{new_run_folder(spark, 'quarantine')}/{config.QUARANTINE_TRAIN}"
    sink_overwrite_op(staging.quarantine_train_rows(_star(spark, folder).feed(config.TRAIN_ROWS)), path)
    return spark.read.parquet(path)


# Current rows --------------------------------------------------------------

def current_train_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per sale id, the latest delivery winning."""
    return _star(spark, folder).current_train


def current_event_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One current forecast-horizon row per event id, the latest delivery winning."""
    return _star(spark, folder).current_events


# Reports -------------------------------------------------------------------

def daily_sales_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Units, distinct items and rows per store and day."""
    return reports.daily_sales_by_store(_star(spark, folder).sales)


def sales_by_state_family_holiday(spark: SparkSession, folder: str) -> DataFrame:
    """Units by state, family and holiday flag over the star schema."""
    s = _star(spark, folder)
    return reports.sales_by_state_family_holiday(s.sales, s.dim_stores, s.dim_items, s.dim_date)


def sales_cube_family_promo_holiday(spark: SparkSession, folder: str) -> DataFrame:
    """Units over every grouping of family, promotion and holiday flags."""
    s = _star(spark, folder)
    return reports.sales_cube_family_promo_holiday(s.sales, s.dim_items, s.dim_date)


def weekly_sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly units rolled up from store to city to state to all."""
    s = _star(spark, folder)
    return reports.weekly_sales_rollup(s.sales, s.dim_stores)


def monthly_growth_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month units change per store."""
    return reports.monthly_growth_by_store(_star(spark, folder).sales)


def rolling_7day_item_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-day units per store and item."""
    return reports.rolling_7day_item_sales(_star(spark, folder).sales)


def stockout_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of days without sales for store-item pairs that usually sell daily."""
    return reports.stockout_gaps(_star(spark, folder).sales)


def store_item_first_last_sale(spark: SparkSession, folder: str) -> DataFrame:
    """First and last sale date per store and item."""
    return reports.store_item_first_last_sale(_star(spark, folder).sales)


def returns_by_store_month(spark: SparkSession, folder: str) -> DataFrame:
    """Returned units per store and month, with their share."""
    return reports.returns_by_store_month(_star(spark, folder).sales)


def top_items_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best-selling items per store."""
    return reports.top_items_per_store(_star(spark, folder).sales, 10)


def top_stores_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Three best-selling stores per state."""
    s = _star(spark, folder)
    return reports.top_stores_per_state(s.sales, s.dim_stores, 3)


def item_sales_rank_in_family(spark: SparkSession, folder: str) -> DataFrame:
    """Dense rank and share of every item within its family."""
    s = _star(spark, folder)
    return reports.item_sales_rank_in_family(s.sales, s.dim_items)


def perishable_sales_share_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Perishable share of each store's yearly units."""
    s = _star(spark, folder)
    return reports.perishable_sales_share_by_store(s.sales, s.dim_items)


def promo_lift_by_family(spark: SparkSession, folder: str) -> DataFrame:
    """Average units on and off promotion per family."""
    s = _star(spark, folder)
    return reports.promo_lift_by_family(s.sales, s.dim_items)


def promo_response_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Average units on and off promotion per store."""
    return reports.promo_response_by_store(_star(spark, folder).sales)


def holiday_vs_normal_sales_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Average daily store units on holidays versus other days."""
    s = _star(spark, folder)
    return reports.holiday_vs_normal_sales_by_store(s.sales, s.dim_date)


def store_type_cluster_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Average daily units per store by store type and cluster."""
    s = _star(spark, folder)
    return reports.store_type_cluster_daily_sales(s.sales, s.dim_stores)


def sales_per_transaction(spark: SparkSession, folder: str) -> DataFrame:
    """Units per customer transaction per store-day."""
    s = _star(spark, folder)
    return reports.sales_per_transaction(s.sales, s.fact_transactions)


def avg_basket_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Average transactions and basket size by store type and weekday."""
    s = _star(spark, folder)
    return reports.avg_basket_by_weekday(reports.sales_per_transaction(s.sales, s.fact_transactions), s.dim_stores)


def transactions_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Store-days with a transaction count but no sales, or the reverse."""
    s = _star(spark, folder)
    return reports.transactions_without_sales(s.sales, s.fact_transactions)


def store_opening_dates(spark: SparkSession, folder: str) -> DataFrame:
    """First and last reporting day per store in both feeds."""
    s = _star(spark, folder)
    return reports.store_opening_dates(s.sales, s.fact_transactions)


def store_missing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps in each store's transaction reporting."""
    return reports.store_missing_days(_star(spark, folder).fact_transactions)


def store_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """The staged holiday applying to each store and date."""
    s = _star(spark, folder)
    return reports.store_holidays(s.staged_holidays, s.dim_stores)


def holiday_effect_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Average daily store units by applying holiday type versus none."""
    s = _star(spark, folder)
    return reports.holiday_effect_by_type(s.sales, reports.store_holidays(s.staged_holidays, s.dim_stores))


def holiday_lead_lag_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Average store-day units in the week before and after national holidays."""
    s = _star(spark, folder)
    return reports.holiday_lead_lag_sales(s.sales, s.staged_holidays)


def family_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Items and perishable items per family."""
    return reports.family_item_counts(_star(spark, folder).dim_items)


def approx_distinct_items_per_store_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct items sold per store and month."""
    return reports.approx_distinct_items_per_store_month(_star(spark, folder).sales)


def approx_sales_quantiles_by_family(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate unit-sales percentiles per family."""
    s = _star(spark, folder)
    return reports.approx_sales_quantiles_by_family(s.sales, s.dim_items)


def heavy_hitter_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items on at least one percent of sales rows."""
    return reports.heavy_hitter_items(_star(spark, folder).sales)


def sample_train_rows_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable one-percent sample of sales rows, per store."""
    return quality.sample_train_rows_by_store(_star(spark, folder).sales)


def store_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store attributes per JSON delivery with their validity interval."""
    return reports.store_history(_star(spark, folder).staged_stores)


def item_history(spark: SparkSession, folder: str) -> DataFrame:
    """Item attributes per item-file delivery with their validity interval."""
    return reports.item_history(_star(spark, folder).staged_items)


def item_store_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of active stores selling each item, per month."""
    return reports.item_store_coverage(_star(spark, folder).sales)


def sales_by_cluster_week(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly units per store cluster with the cluster's share of the week."""
    s = _star(spark, folder)
    return reports.sales_by_cluster_week(s.sales, s.dim_stores)


# Comparisons ---------------------------------------------------------------

def late_row_impact_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """What late and corrected sales rows changed in each month's units."""
    return comparisons.late_row_impact_by_month(_star(spark, folder).feed(config.TRAIN_ROWS))


def class_sales_restated(spark: SparkSession, folder: str) -> DataFrame:
    """Units per item class, by the class when sold and by today's."""
    s = _star(spark, folder)
    return comparisons.class_sales_restated(s.sales, s.staged_items)


def store_cluster_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Sales shares of the old and the new cluster around each store's change of cluster."""
    s = _star(spark, folder)
    return comparisons.store_cluster_drift(s.sales, s.staged_stores)


def like_for_like_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year growth per state over stores that traded in both years."""
    s = _star(spark, folder)
    return comparisons.like_for_like_growth(s.sales, s.dim_stores)


def reconcile_store_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Stores on which the CSV and the JSON store feed disagree."""
    s = _star(spark, folder)
    return comparisons.reconcile_store_feeds(staging.stage_stores_csv(s.feed(config.STORE_ROWS)), s.dim_stores)


def group_stores_by_sales_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Stores regrouped by their mix of item families."""
    s = _star(spark, folder)
    return comparisons.group_stores_by_sales_mix(s.sales, s.dim_items, s.dim_stores)


# Data quality --------------------------------------------------------------

def duplicate_train_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Sale ids delivered more than once."""
    return quality.duplicate_train_ids(_star(spark, folder).feed(config.TRAIN_ROWS))


def late_train_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Late-arriving train rows per store and delay bucket."""
    return quality.late_train_rows(_star(spark, folder).feed(config.TRAIN_ROWS))


def train_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One line per delivered train file."""
    return quality.train_file_manifest(_star(spark, folder).feed(config.TRAIN_ROWS))


def resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Train files that exactly re-deliver an earlier file."""
    return quality.resent_files(_star(spark, folder).feed(config.TRAIN_ROWS))


def promo_flag_coverage_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Promotion flag coverage per month."""
    return quality.promo_flag_coverage_by_month(_star(spark, folder).feed(config.TRAIN_ROWS))


def holiday_priority_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Dates whose best-ranked holiday rows disagree."""
    return quality.holiday_priority_ties(_star(spark, folder).feed(config.HOLIDAY_ROWS))


def item_attribute_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Item attribute changes between deliveries."""
    return quality.item_attribute_changes(_star(spark, folder).staged_items)


def store_attribute_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Store attribute changes between JSON deliveries."""
    return quality.store_attribute_changes(_star(spark, folder).staged_stores)


def traffic_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Store-days whose transaction count is far from the store's weekday norm."""
    return quality.traffic_anomalies(_star(spark, folder).fact_transactions)


def orphan_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact rows without a dimension match, per dimension and raw value."""
    return quality.orphan_fact_keys(_star(spark, folder).fact_sales)


def events_unknown_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast-horizon rows with an unknown store or item."""
    s = _star(spark, folder)
    return quality.events_unknown_keys(s.current_events, s.dim_stores, s.dim_items)


def cold_start_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Store-item pairs to forecast that never sold."""
    s = _star(spark, folder)
    return quality.cold_start_pairs(s.current_events, s.sales)


def event_promo_share_by_store_day(spark: SparkSession, folder: str) -> DataFrame:
    """Promotion share of forecast-horizon items per store and day."""
    return quality.event_promo_share_by_store_day(_star(spark, folder).current_events)


# Dimensions and facts computed without writing (used by analysis) ----------

def store_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The store dimension as the JSON load builds it, computed in memory."""
    return _star(spark, folder).dim_stores


def item_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The item dimension as the item load builds it, computed in memory."""
    return _star(spark, folder).dim_items


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The date dimension as the holiday load builds it, computed in memory."""
    return _star(spark, folder).dim_date


def distinct_items_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Different items sold by each state's stores in 7 to 364 days up to each month's end, from stored daily summaries."""
    s = _star(spark, folder)
    summaries = stored(item_summaries.daily_summaries(s.sales), "item-summaries")
    periods = item_summaries.month_ends(spark, config.TRAIN_START, config.TRAIN_END, [7, 28, 91, 364])
    return item_summaries.distinct_items(summaries, s.dim_stores, periods)


def store_traffic_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of steady customer traffic for each store, and the change from one to the next."""
    return traffic_shifts.store_traffic_shifts(_star(spark, folder).fact_transactions)


# Audited loads (write stage, mart and log tables) ---------------------------

def _warehouse(spark: SparkSession, purpose: str) -> loads.Warehouse:
    """A fresh warehouse root under the session's shared folder."""
    return loads.Warehouse(spark, new_run_folder(spark, purpose))


def load_stores_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stores stage from stores.csv rows."""
    return loads.load_stores_csv(_warehouse(spark, "load-stores-csv"), read_feed(spark, folder, config.STORE_ROWS))


def load_stores_json(spark: SparkSession, folder: str) -> DataFrame:
    """Stage store JSON files and upsert the store dimension."""
    return loads.load_stores_json(_warehouse(spark, "load-stores-json"), read_feed(spark, folder, config.STORE_DOCS))


def load_items(spark: SparkSession, folder: str) -> DataFrame:
    """Stage item files and upsert the item dimension."""
    return loads.load_items(_warehouse(spark, "load-items"), read_feed(spark, folder, config.ITEM_LINES))


def load_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the holiday list and rebuild the date dimension."""
    return loads.load_holidays(_warehouse(spark, "load-holidays"), read_feed(spark, folder, config.HOLIDAY_ROWS))


def load_events(spark: SparkSession, folder: str) -> DataFrame:
    """Append forecast-horizon events to the events stage."""
    return loads.load_events(_warehouse(spark, "load-events"), read_feed(spark, folder, config.EVENT_ROWS))


def load_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the store dimension, then stage transactions and upsert the transactions fact."""
    wh = _warehouse(spark, "load-transactions")
    loads.load_stores_json(wh, read_feed(spark, folder, config.STORE_DOCS))
    return loads.load_transactions(wh, read_feed(spark, folder, config.TRAFFIC_ROWS))


def load_train_events(spark: SparkSession, folder: str) -> DataFrame:
    """Load store and item dimensions, then stage train rows and rebuild the sales fact."""
    wh = _warehouse(spark, "load-train-events")
    loads.load_stores_json(wh, read_feed(spark, folder, config.STORE_DOCS))
    loads.load_items(wh, read_feed(spark, folder, config.ITEM_LINES))
    return loads.load_train_events(wh, read_feed(spark, folder, config.TRAIN_ROWS))


def run_all_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Run every feed load once, dimensions before facts; report the process log per step."""
    wh = _warehouse(spark, "run-all-loads")
    return loads.run_all_loads(wh, lambda name: read_feed(spark, folder, name))


# Forecasts -----------------------------------------------------------------

def forecast_store_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Daily transaction counts per active store over the forecast horizon."""
    s = _star(spark, folder)
    return forecast.forecast_store_transactions(s.fact_transactions, s.staged_holidays)


def forecast_accuracy_by_family(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out error of the unit-sales model per item family, trained before 2024-06-15 and
    scored on 2024-06-15..2024-06-30 sale days, against the 28-day pair mean."""
    s = _star(spark, folder)
    return forecast.holdout_unit_sales_by_family(s.sales, s.dim_items, s.staged_holidays, "2024-06-15", "2024-06-30")


def forecast_unit_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Units per forecast-horizon row from the sales history."""
    s = _star(spark, folder)
    return forecast.forecast_unit_sales(s.sales, s.current_events, s.dim_items, s.staged_holidays)


# Building blocks, each applied over a whole feed --------------------------

def stage_stores_csv(spark: SparkSession, folder: str) -> DataFrame:
    """stores.csv rows cleaned for the stores stage (without writing it)."""
    return staging.stage_stores_csv(read_feed(spark, folder, config.STORE_ROWS))


def stage_events(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast-horizon rows typed against the five-column events schema."""
    return staging.stage_events(read_feed(spark, folder, config.EVENT_ROWS))


def project_alias(spark: SparkSession, folder: str) -> DataFrame:
    """Select, compute and rename columns: the stores CSV projection."""
    return staging.stage_stores_csv(read_feed(spark, folder, config.STORE_ROWS))


def filter_positive_key(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed item records whose item number is a lenient integer above 0, text unchanged."""
    parsed = staging.parse_item_lines(read_feed(spark, folder, config.ITEM_LINES))
    return parsed.where(rf.lenient_int("ITEM_NBR") > 0).select("FILE_NAME", "LINE_NO", "ITEM_NBR")


def priority_case(spark: SparkSession, folder: str) -> DataFrame:
    """Each holiday row's locale and its priority rank (National 1, Regional 2, Local 3, else 4)."""
    return staging.typed_holidays(read_feed(spark, folder, config.HOLIDAY_ROWS)).select("LOCALE", "LOCALE_RANK")


def row_number_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Holiday rows numbered within their date by locale rank and the tie-breaking fields."""
    typed = staging.typed_holidays(read_feed(spark, folder, config.HOLIDAY_ROWS))
    order = [F.col("LOCALE_RANK").asc()] + [F.col(c).asc_nulls_last() for c in staging.HOLIDAY_COLUMNS[1:]]
    return row_number_by_priority_op(typed, ["DATE"], order, "RANK").drop("LOCALE_RANK")


def filter_equal(spark: SparkSession, folder: str) -> DataFrame:
    """The holiday rows numbered 1 within their date."""
    ranked = row_number_by_priority(spark, folder)
    return ranked.where(F.col("RANK") == 1)


def drop_column(spark: SparkSession, folder: str) -> DataFrame:
    """The first-ranked holiday rows with the helper rank column removed."""
    return filter_equal(spark, folder).drop("RANK")


def top1_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The best-ranked holiday row of each date, before work days are removed."""
    typed = staging.typed_holidays(read_feed(spark, folder, config.HOLIDAY_ROWS))
    order = [F.col("LOCALE_RANK").asc()] + [F.col(c).asc_nulls_last() for c in staging.HOLIDAY_COLUMNS[1:]]
    return top1_per_key_op(typed, ["DATE"], order).select(*staging.HOLIDAY_COLUMNS)


def filter_not_equal(spark: SparkSession, folder: str) -> DataFrame:
    """Holiday rows whose type is not 'Work Day' (rows without a type go too)."""
    typed = staging.typed_holidays(read_feed(spark, folder, config.HOLIDAY_ROWS))
    return typed.where(F.col("TYPE") != config.WORK_DAY).select(*staging.HOLIDAY_COLUMNS)


def digits_only(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction count text and its digits."""
    rows = read_feed(spark, folder, config.TRAFFIC_ROWS)
    return rows.select(
        F.col("file_name").alias("FILE_NAME"), F.col("transactions").alias("RAW_TRANSACTIONS"),
        rf.digits_only("transactions").alias("DIGITS"),
    )


def title_case(spark: SparkSession, folder: str) -> DataFrame:
    """Store names and their title-cased forms."""
    rows = read_feed(spark, folder, config.STORE_ROWS)
    return rows.select(
        F.col("city").alias("RAW_CITY"), rf.title_case("city").alias("CITY"),
        F.col("state").alias("RAW_STATE"), rf.title_case("state").alias("STATE"),
        F.col("type").alias("RAW_TYPE"), rf.title_case("type").alias("TYPE"),
    )


def digits_to_int(spark: SparkSession, folder: str) -> DataFrame:
    """Store numbers from the JSON documents and their repaired integer keys."""
    parsed = staging.parse_store_docs(read_feed(spark, folder, config.STORE_DOCS))
    return parsed.select(
        "FILE_NAME", F.col("store_nbr").alias("RAW_STORE_NBR"), rf.digits_to_int("store_nbr").alias("STORE_NBR")
    )


def parse_typed_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Train id, date and store text with their typed values (NULL where unreadable)."""
    t = rf.empty_to_null
    rows = read_feed(spark, folder, config.TRAIN_ROWS)
    return rows.select(
        F.col("id").alias("RAW_ID"), rf.strict_int(t("id")).alias("ID"),
        F.col("date").alias("RAW_DATE"), rf.parse_date(t("date")).alias("DATE"),
        F.col("store_nbr").alias("RAW_STORE_NBR"), rf.strict_int(t("store_nbr")).alias("STORE_NBR"),
    )


def job_id_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Stage item rows stamped with one fresh job id for the run."""
    staged = _star(spark, folder).staged_items
    return staged.withColumn("JOB_ID", F.lit(new_job_id()))


def sink_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the transactions stage rows twice to a fresh table and read it back (no deduplication)."""
    path = f"{new_run_folder(spark, 'sink-append')}/{config.TMP_TRANSACTIONS}"
    staged = staging.stage_transactions(read_feed(spark, folder, config.TRAFFIC_ROWS))
    sink_append_op(staged, path)
    sink_append_op(staged, path)
    return spark.read.parquet(path)


def sink_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite a fresh table twice with the transactions stage rows and read it back."""
    path = f"{new_run_folder(spark, 'sink-overwrite')}/{config.TMP_TRANSACTIONS}"
    staged = staging.stage_transactions(read_feed(spark, folder, config.TRAFFIC_ROWS))
    sink_overwrite_op(staged, path)
    sink_overwrite_op(staged, path)
    return spark.read.parquet(path)


def sink_connector(spark: SparkSession, folder: str) -> DataFrame:
    """Write the transactions stage through the generic connector writer and read it back.

    The connector comes from the session settings (see
    `plans.export.connector_from_session`); without one, a file connector.
    """
    root = new_run_folder(spark, "sink-connector")
    fmt, options_for = export.connector_from_session(spark, root)
    staged = staging.stage_transactions(read_feed(spark, folder, config.TRAFFIC_ROWS))
    sink_connector_op(staged, fmt, options_for(config.TMP_TRANSACTIONS), config.TMP_TRANSACTIONS, "append")
    return spark.read.format(fmt).options(**dict(options_for(config.TMP_TRANSACTIONS))).option(
        "dbtable", config.TMP_TRANSACTIONS).load()


def export_mart_to_database(spark: SparkSession, folder: str) -> DataFrame:
    """Load the dimensions and facts, then write them through the session's connector.

    Returns one row per exported table with the rows written.
    """
    wh = _warehouse(spark, "export-mart")
    loads.load_stores_json(wh, read_feed(spark, folder, config.STORE_DOCS))
    loads.load_items(wh, read_feed(spark, folder, config.ITEM_LINES))
    loads.load_holidays(wh, read_feed(spark, folder, config.HOLIDAY_ROWS))
    loads.load_transactions(wh, read_feed(spark, folder, config.TRAFFIC_ROWS))
    loads.load_train_events(wh, read_feed(spark, folder, config.TRAIN_ROWS))
    fmt, options_for = export.connector_from_session(spark, f"{wh.root}/exports")
    return export.export_mart(wh, fmt, options_for)


def audited_load(spark: SparkSession, folder: str) -> DataFrame:
    """One audited feed load (items: stage, then dimension) and its per-step log summary."""
    wh = _warehouse(spark, "audited-load")
    job_id = new_job_id()
    loads.load_items(wh, read_feed(spark, folder, config.ITEM_LINES), job_id)
    return step_summary(wh.log.read(), [job_id])


def process_log(spark: SparkSession, folder: str) -> DataFrame:
    """The raw process log of one audited items load: a start and an end row per step."""
    wh = _warehouse(spark, "process-log")
    loads.load_items(wh, read_feed(spark, folder, config.ITEM_LINES))
    return wh.log.read().drop("LOGGED_AT")
