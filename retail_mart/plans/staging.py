"""Stage pipelines: raw feed text -> cleaned, typed stage rows.

Each function takes a raw feed DataFrame (the feed table, or the same layout
read from delivered files) and returns stage rows. All work is narrow
(projection and filters) except `stage_holidays`, which keeps one row per date
and shuffles once on the date. `file_name` / `file_time` are carried as
`FILE_NAME` / `FILE_TIME` so later steps can order deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_mart import config
from retail_mart import functions as rf
from retail_mart import schemas
from retail_mart.operators import top1_per_key
from retail_mart.sources import parse_csv_lines, parse_json_documents

ITEM_FIELDS = ["ITEM_NBR", "FAMILY", "CLASS", "PERISHABLE"]


def stage_stores_csv(store_rows: DataFrame) -> DataFrame:
    """stores.csv rows: integer key, title-cased names, digit-only cluster.

    A noisy key ('#8', ' 7') is NULL here because the CSV schema reads it as an
    integer; the JSON load repairs keys instead.
    """
    t = rf.empty_to_null
    return store_rows.select(
        rf.strict_int(t("store_nbr")).alias("STORE_NBR"),
        rf.title_case(t("city")).alias("CITY"),
        rf.title_case(t("state")).alias("STATE"),
        rf.title_case(t("type")).alias("TYPE"),
        rf.digits_only(t("cluster")).alias("CLUSTER"),
    )


def parse_store_docs(store_docs: DataFrame) -> DataFrame:
    """One text row per store object of each JSON document (see `parse_json_documents`)."""
    parsed = parse_json_documents(store_docs.select("file_name", "file_time", "doc"), "doc", schemas.STORES_JSON)
    return parsed.withColumnRenamed("file_name", "FILE_NAME").withColumnRenamed("file_time", "FILE_TIME")


def stage_stores_json(parsed_docs: DataFrame) -> DataFrame:
    """Stores from JSON: repaired integer key, title-cased names, digit-only cluster."""
    return parsed_docs.select(
        "FILE_NAME",
        "FILE_TIME",
        rf.digits_to_int("store_nbr").alias("STORE_NBR"),
        rf.title_case("city").alias("CITY"),
        rf.title_case("state").alias("STATE"),
        rf.title_case("type").alias("TYPE"),
        rf.digits_only("cluster").alias("CLUSTER"),
    )


def _item_records(item_lines: DataFrame) -> DataFrame:
    """Item lines after the header, non-empty, split into the four CSV fields."""
    body = item_lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    parsed = parse_csv_lines(body, "line", ITEM_FIELDS)
    return parsed.withColumn("_key", rf.lenient_int("ITEM_NBR"))


def parse_item_lines(item_lines: DataFrame) -> DataFrame:
    """Item CSV records with exactly four fields, one row per line, as text."""
    records = _item_records(item_lines).where(F.col("_fields") == len(ITEM_FIELDS))
    return records.select(
        F.col("file_name").alias("FILE_NAME"),
        F.col("file_time").alias("FILE_TIME"),
        F.col("line_no").alias("LINE_NO"),
        *ITEM_FIELDS,
    )


def stage_items(parsed_items: DataFrame) -> DataFrame:
    """Items with a positive lenient-integer key; digits only in class and perishable."""
    kept = parsed_items.where(rf.lenient_int("ITEM_NBR") > 0)
    return kept.select(
        "FILE_NAME",
        "FILE_TIME",
        "LINE_NO",
        "ITEM_NBR",
        "FAMILY",
        rf.digits_only("CLASS").alias("CLASS"),
        rf.digits_only("PERISHABLE").alias("PERISHABLE"),
    )


def quarantine_item_lines(item_lines: DataFrame) -> DataFrame:
    """Non-empty item lines after the header that the stage does not keep, with the reason.

    Computed from the same single parse as the stage, so every such line lands
    in exactly one of the two.
    """
    records = _item_records(item_lines)
    reason = (
        F.when(F.col("_fields") != len(ITEM_FIELDS), F.lit("malformed"))
        .when(F.coalesce(F.col("_key") > 0, F.lit(False)), F.lit(None))
        .otherwise(F.lit("bad_key"))
    )
    out = records.withColumn("REASON", reason).where(F.col("REASON").isNotNull())
    return out.select(
        F.col("file_name").alias("FILE_NAME"),
        F.col("line_no").alias("LINE_NO"),
        F.col("line").alias("LINE"),
        "REASON",
    )


def typed_holidays(holiday_rows: DataFrame) -> DataFrame:
    """Holiday rows with a parsed DATE, empty text as NULL, and the locale rank."""
    t = rf.empty_to_null
    return holiday_rows.select(
        rf.parse_date(t("date")).alias("DATE"),
        t("type").alias("TYPE"),
        t("locale").alias("LOCALE"),
        t("locale_name").alias("LOCALE_NAME"),
        t("description").alias("DESCRIPTION"),
        t("transferred").alias("TRANSFERRED"),
    ).withColumn("LOCALE_RANK", rf.priority_rank("LOCALE", config.LOCALE_PRIORITY))


HOLIDAY_COLUMNS = ["DATE", "TYPE", "LOCALE", "LOCALE_NAME", "DESCRIPTION", "TRANSFERRED"]


def stage_holidays(holiday_rows: DataFrame) -> DataFrame:
    """The best-ranked holiday row of each date, unless that row is a work day.

    Ranking comes first: a date whose chosen row is a 'Work Day' (or has no
    type) disappears; the runner-up is never promoted. Ties on rank are broken
    by the remaining fields, ascending with NULLs last, so the choice is stable.
    """
    typed = typed_holidays(holiday_rows)
    order = [F.col("LOCALE_RANK").asc()] + [F.col(c).asc_nulls_last() for c in HOLIDAY_COLUMNS[1:]]
    best = top1_per_key(typed, ["DATE"], order)
    return best.where(F.col("TYPE") != config.WORK_DAY).select(*HOLIDAY_COLUMNS)


def stage_transactions(traffic_rows: DataFrame) -> DataFrame:
    """Daily store transaction rows: typed date and store, digits of the count."""
    t = rf.empty_to_null
    return traffic_rows.select(
        F.col("file_name").alias("FILE_NAME"),
        F.col("file_time").alias("FILE_TIME"),
        rf.parse_date(t("date")).alias("DATE"),
        rf.strict_int(t("store_nbr")).alias("STORE_NBR"),
        rf.digits_only(t("transactions")).alias("TRANSACTIONS"),
    )


def stage_events(event_rows: DataFrame) -> DataFrame:
    """Forecast-horizon rows typed against the five-column events schema."""
    t = rf.empty_to_null
    return event_rows.select(
        F.col("file_name").alias("FILE_NAME"),
        F.col("file_time").alias("FILE_TIME"),
        rf.strict_int(t("id")).alias("ID"),
        rf.parse_date(t("date")).alias("DATE"),
        rf.strict_int(t("store_nbr")).alias("STORE_NBR"),
        t("item_nbr").alias("ITEM_NBR"),
        t("onpromotion").alias("ONPROMOTION"),
    )


def stage_train_events(train_rows: DataFrame) -> DataFrame:
    """Sales rows typed against the six-column train schema; sales and promotion text untouched."""
    t = rf.empty_to_null
    return train_rows.select(
        F.col("file_name").alias("FILE_NAME"),
        F.col("file_time").alias("FILE_TIME"),
        rf.strict_int(t("id")).alias("ID"),
        rf.parse_date(t("date")).alias("DATE"),
        rf.strict_int(t("store_nbr")).alias("STORE_NBR"),
        t("item_nbr").alias("ITEM_NBR"),
        t("unit_sales").alias("UNIT_SALES"),
        t("onpromotion").alias("ONPROMOTION"),
    )


TRAIN_TEXT_COLUMNS = ["id", "date", "store_nbr", "item_nbr", "unit_sales", "onpromotion"]


def train_failures(train_rows: DataFrame) -> DataFrame:
    """Adds `REASONS`: the train fields that cannot be typed, comma separated ('' if none)."""
    t = rf.empty_to_null
    promo = t("onpromotion")
    item_key = rf.lenient_int(t("item_nbr"))
    failing = [
        ("id", rf.strict_int(t("id")).isNull()),
        ("date", rf.parse_date(t("date")).isNull()),
        ("store_nbr", rf.strict_int(t("store_nbr")).isNull()),
        ("item_nbr", ~F.coalesce(item_key > 0, F.lit(False))),
        ("unit_sales", ~rf.is_decimal_text(t("unit_sales"))),
        ("onpromotion", promo.isNotNull() & rf.parse_flag(promo).isNull()),
    ]
    reasons = F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in failing])
    return train_rows.withColumn("REASONS", reasons)


def quarantine_train_rows(train_rows: DataFrame) -> DataFrame:
    """Train rows with at least one field that cannot be typed, naming every failing field."""
    flagged = train_failures(train_rows).where(F.col("REASONS") != "")
    return flagged.select(*TRAIN_TEXT_COLUMNS, "file_name", "file_time", "REASONS")
