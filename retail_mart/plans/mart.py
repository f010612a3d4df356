"""Star schema: store, item and date dimensions, sales and transactions facts.

Dimensions are small and bounded (stores, items, calendar days); facts grow with
the data. Fact-to-dimension lookups are plain equi-joins: adaptive execution
broadcasts a dimension when its measured size is under the broadcast threshold
and falls back to a shuffle join (with skew splitting) otherwise, so no
unchecked broadcast hint is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart import config
from retail_mart import functions as rf
from retail_mart.operators import latest_per_key, non_null_keys

DELIVERY_ORDER = ["FILE_TIME", "FILE_NAME"]


def _source_columns() -> list[Column]:
    """The delivery a row came from, as SOURCE_TIME and SOURCE_FILE."""
    return [F.col("FILE_TIME").alias("SOURCE_TIME"), F.col("FILE_NAME").alias("SOURCE_FILE")]


def store_dimension(staged_stores: DataFrame, with_source: bool = False) -> DataFrame:
    """One row per store: the row of the latest delivery holding it (NULL keys skipped).

    With `with_source`, the delivery it came from is kept as SOURCE_TIME and SOURCE_FILE.
    """
    rows = non_null_keys(staged_stores, ["STORE_NBR"]).select(
        *DELIVERY_ORDER, "STORE_NBR", "CITY", "STATE", "TYPE", "CLUSTER"
    )
    latest = latest_per_key(rows, ["STORE_NBR"], DELIVERY_ORDER)
    return latest.select(
        F.col("STORE_NBR").alias("STORE_KEY"),
        "CITY",
        "STATE",
        "TYPE",
        F.col("CLUSTER").try_cast("int").alias("CLUSTER"),
        *(_source_columns() if with_source else []),
    )


def typed_items(staged_items: DataFrame) -> DataFrame:
    """Stage item rows with the dimension's types: integer key and class, boolean perishable."""
    return staged_items.select(
        *DELIVERY_ORDER,
        rf.lenient_int("ITEM_NBR").alias("ITEM_KEY"),
        "FAMILY",
        F.col("CLASS").try_cast("int").alias("CLASS"),
        rf.parse_bit("PERISHABLE").alias("PERISHABLE"),
    )


def item_dimension(staged_items: DataFrame, with_source: bool = False) -> DataFrame:
    """One row per item key: the row of the latest delivery holding it."""
    latest = latest_per_key(typed_items(staged_items), ["ITEM_KEY"], DELIVERY_ORDER)
    return latest.select("ITEM_KEY", "FAMILY", "CLASS", "PERISHABLE", *(_source_columns() if with_source else []))


def calendar(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Every day from `start` to `end` inclusive, one row each."""
    days = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return spark.range(1).select(F.explode(days).alias("DATE"))


def date_dimension(spark: SparkSession, staged_holidays: DataFrame,
                   start: str = config.CALENDAR_START, end: str = config.CALENDAR_END) -> DataFrame:
    """A gap-free calendar over [start, end] carrying the staged holiday of each day."""
    holidays = staged_holidays.where(F.col("DATE").isNotNull()).select(
        "DATE",
        F.col("TYPE").alias("HOLIDAY_TYPE"),
        "LOCALE",
        "LOCALE_NAME",
        "DESCRIPTION",
        rf.parse_true_false("TRANSFERRED").alias("TRANSFERRED"),
        F.lit(True).alias("_staged"),
    )
    days = calendar(spark, start, end).join(holidays, "DATE", "left")
    return days.select(
        rf.date_key("DATE").alias("DATE_KEY"),
        "DATE",
        F.year("DATE").alias("YEAR"),
        F.quarter("DATE").alias("QUARTER"),
        F.month("DATE").alias("MONTH"),
        F.dayofmonth("DATE").alias("DAY"),
        rf.iso_weekday("DATE").alias("ISO_WEEKDAY"),
        F.coalesce(F.col("_staged"), F.lit(False)).alias("IS_HOLIDAY"),
        "HOLIDAY_TYPE",
        "LOCALE",
        "LOCALE_NAME",
        "DESCRIPTION",
        "TRANSFERRED",
    )


def resolve_key(fact: DataFrame, fact_col: Column | str, dim: DataFrame, dim_key: str, out: str) -> DataFrame:
    """Adds `out`: the fact's value when it is a key of `dim`, else -1 (NULL included).

    The lookup is a left join on the dimension key only, so a fact row is never
    lost or doubled (dimension keys are unique).
    """
    keys = dim.select(F.col(dim_key).alias(f"_{out}"))
    value = F.col(fact_col) if isinstance(fact_col, str) else fact_col
    joined = fact.withColumn(f"_{out}_probe", value).join(
        keys, F.col(f"_{out}_probe") == F.col(f"_{out}"), "left"
    )
    return joined.withColumn(out, F.coalesce(F.col(f"_{out}"), F.lit(-1))).drop(f"_{out}", f"_{out}_probe")


def transactions_fact(staged_transactions: DataFrame, dim_stores: DataFrame,
                      start: str = config.CALENDAR_START, end: str = config.CALENDAR_END,
                      with_source: bool = False) -> DataFrame:
    """One row per (DATE, STORE_NBR): the latest delivery's count, with date and store keys."""
    rows = non_null_keys(staged_transactions, ["DATE", "STORE_NBR"]).select(
        *DELIVERY_ORDER, "DATE", "STORE_NBR", "TRANSACTIONS"
    )
    latest = latest_per_key(rows, ["DATE", "STORE_NBR"], DELIVERY_ORDER)
    typed = latest.select(
        "DATE",
        "STORE_NBR",
        rf.date_key_in_range("DATE", start, end).alias("DATE_KEY"),
        rf.digits_to_long("TRANSACTIONS").alias("TRANSACTIONS"),
        *_source_columns(),
    )
    keyed = resolve_key(typed, "STORE_NBR", dim_stores, "STORE_KEY", "STORE_KEY")
    source = ["SOURCE_TIME", "SOURCE_FILE"] if with_source else []
    return keyed.select("DATE", "STORE_NBR", "DATE_KEY", "STORE_KEY", "TRANSACTIONS", *source)


def sales_fact(staged_train: DataFrame, dim_stores: DataFrame, dim_items: DataFrame,
               start: str = config.CALENDAR_START, end: str = config.CALENDAR_END,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """One fact row per staged sales row with typed measures and resolved keys.

    Unknown dates, stores and items get key -1 and keep their source columns.
    """
    typed = staged_train.select(
        *keep,
        "ID",
        "DATE",
        "STORE_NBR",
        "ITEM_NBR",
        rf.date_key_in_range("DATE", start, end).alias("DATE_KEY"),
        rf.lenient_int("ITEM_NBR").alias("_item"),
        rf.parse_decimal("UNIT_SALES").alias("UNIT_SALES"),
        rf.parse_flag("ONPROMOTION").alias("ONPROMOTION"),
    )
    keyed = resolve_key(typed, "STORE_NBR", dim_stores, "STORE_KEY", "STORE_KEY")
    keyed = resolve_key(keyed, "_item", dim_items, "ITEM_KEY", "ITEM_KEY")
    return keyed.select(
        *keep, "ID", "DATE", "STORE_NBR", "ITEM_NBR", "DATE_KEY", "STORE_KEY", "ITEM_KEY", "UNIT_SALES", "ONPROMOTION"
    )


def typed_train_rows(train_rows: DataFrame) -> DataFrame:
    """Train rows typed for analysis: integer id/store, date, item key, decimal sales, flag."""
    t = rf.empty_to_null
    return train_rows.select(
        rf.strict_int(t("id")).alias("ID"),
        rf.parse_date(t("date")).alias("DATE"),
        rf.strict_int(t("store_nbr")).alias("STORE_NBR"),
        rf.lenient_int(t("item_nbr")).alias("ITEM_KEY"),
        rf.parse_decimal(t("unit_sales")).alias("UNIT_SALES"),
        rf.parse_flag(t("onpromotion")).alias("ONPROMOTION"),
        F.col("file_name").alias("FILE_NAME"),
        F.col("file_time").alias("FILE_TIME"),
    )


CURRENT_TRAIN_COLUMNS = ["ID", "DATE", "STORE_NBR", "ITEM_KEY", "UNIT_SALES", "ONPROMOTION", "FILE_NAME"]


def current_train_rows(train_rows: DataFrame) -> DataFrame:
    """One current row per sale id: the version of the latest delivery holding it.

    Exact repeats and re-sent files count once; a later correction replaces the
    earlier sales. One shuffle on ID.
    """
    typed = typed_train_rows(train_rows).where(F.col("ID").isNotNull())
    latest = latest_per_key(typed, ["ID"], ["FILE_TIME", "FILE_NAME"], few_copies=True)
    return latest.select(*CURRENT_TRAIN_COLUMNS)


def current_fact_rows(sales: DataFrame) -> DataFrame:
    """As `current_train_rows`, from the sales fact with its source columns."""
    typed = sales.where(F.col("ID").isNotNull()).select(
        "ID", "DATE", "STORE_NBR", rf.lenient_int("ITEM_NBR").alias("ITEM_KEY"), "UNIT_SALES", "ONPROMOTION",
        F.col("SOURCE_FILE").alias("FILE_NAME"), F.col("SOURCE_TIME").alias("FILE_TIME"))
    return latest_per_key(typed, ["ID"], DELIVERY_ORDER, few_copies=True).select(*CURRENT_TRAIN_COLUMNS)


def sales_rows(current: DataFrame) -> DataFrame:
    """Current sales rows usable for analysis: date, store, item and sales all known."""
    return non_null_keys(current, ["DATE", "STORE_NBR", "ITEM_KEY", "UNIT_SALES"])


def current_event_rows(event_rows: DataFrame) -> DataFrame:
    """One current forecast-horizon row per event id, the latest delivery winning."""
    t = rf.empty_to_null
    typed = event_rows.select(
        rf.strict_int(t("id")).alias("ID"),
        rf.parse_date(t("date")).alias("DATE"),
        rf.strict_int(t("store_nbr")).alias("STORE_NBR"),
        rf.lenient_int(t("item_nbr")).alias("ITEM_KEY"),
        rf.parse_flag(t("onpromotion")).alias("PROMO"),
        F.col("file_name").alias("FILE_NAME"),
        F.col("file_time").alias("FILE_TIME"),
    ).where(F.col("ID").isNotNull())
    latest = latest_per_key(typed, ["ID"], ["FILE_TIME", "FILE_NAME"])
    return latest.select("ID", "DATE", "STORE_NBR", "ITEM_KEY", "PROMO")
