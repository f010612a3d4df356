"""Delivery and data-quality checks on the raw feeds and the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_mart import config
from retail_mart import functions as rf
from retail_mart.operators import attribute_changes, bernoulli_sample, spread
from retail_mart.plans import mart, staging
from retail_mart.session import stored

TRAIN_CONTENT = ["id", "date", "store_nbr", "item_nbr", "unit_sales", "onpromotion"]
VERSION_CONTENT = ["date", "store_nbr", "item_nbr", "unit_sales", "onpromotion"]


def duplicate_train_ids(train_rows: DataFrame) -> DataFrame:
    """Sale ids delivered more than once: rows, files, distinct versions, first and last arrival."""
    rows = train_rows.withColumn("ID", rf.strict_int(rf.empty_to_null("id"))).where(F.col("ID").isNotNull())
    # A plain count finds the few repeated ids, so distinct counts only see their rows.
    repeated = rows.groupBy("ID").count().where("count > 1").select("ID")
    rows = rows.join(repeated, "ID", "left_semi")
    out = rows.groupBy("ID").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.countDistinct("file_name").alias("FILES"),
        F.countDistinct(F.struct(*VERSION_CONTENT)).alias("VERSIONS"),
        F.min("file_time").alias("FIRST_FILE_TIME"),
        F.max("file_time").alias("LAST_FILE_TIME"),
    )
    return out


def late_train_rows(train_rows: DataFrame, min_delay: int = 7) -> DataFrame:
    """Rows arriving more than `min_delay` days after their sale date, per store and delay bucket."""
    t = rf.empty_to_null
    rows = train_rows.select(
        rf.strict_int(t("store_nbr")).alias("STORE_NBR"),
        F.datediff(rf.utc_day("file_time"), rf.parse_date(t("date"))).alias("DELAY"),
    ).where(F.col("STORE_NBR").isNotNull() & F.col("DELAY").isNotNull() & (F.col("DELAY") > min_delay))
    bucket = F.when(F.col("DELAY") <= 30, "8-30").when(F.col("DELAY") <= 90, "31-90").otherwise("91+")
    return rows.withColumn("BUCKET", bucket).groupBy("STORE_NBR", "BUCKET").agg(
        F.count(F.lit(1)).alias("ROWS"), F.max("DELAY").cast("int").alias("MAX_DELAY")
    )


def train_file_manifest(train_rows: DataFrame) -> DataFrame:
    """One line per delivered train file: rows, date range, arrival, failing rows, distinct ids."""
    flagged = staging.train_failures(train_rows).withColumn("DATE", rf.parse_date(rf.empty_to_null("date")))
    # Ids hardly repeat within a file, so they are dealt out before they are grouped.
    return spread(flagged, ["file_name", "id"]).groupBy(F.col("file_name").alias("FILE_NAME")).agg(
        F.max("file_time").alias("FILE_TIME"),
        F.count(F.lit(1)).alias("ROWS"),
        F.min("DATE").alias("MIN_DATE"),
        F.max("DATE").alias("MAX_DATE"),
        F.count(F.when(F.col("REASONS") != "", F.lit(1))).alias("BAD_ROWS"),
        F.countDistinct("id").alias("DISTINCT_IDS"),
    )


def _null_safe_hash(cols: list[str], salt: str):
    parts = []
    for c in cols:
        parts += [F.col(c).isNull(), F.coalesce(F.col(c), F.lit(""))]
    return F.xxhash64(F.lit(salt), *parts)


def resent_files(train_rows: DataFrame) -> DataFrame:
    """Pairs of train files with exactly the same multiset of rows.

    Each file gets an order-independent fingerprint (row count and two sums of
    independent 64-bit row hashes, summed as exact decimals), stored once. Every
    file that shares a fingerprint is then compared row by row with the first file
    of its group, so the work grows with the number of copies, and a hash collision
    never makes a false pair. Only those files' rows take part in the comparison.
    """
    rows = train_rows.select("file_name", "file_time", *TRAIN_CONTENT)
    hashed = rows.withColumn("_h1", _null_safe_hash(TRAIN_CONTENT, "a").cast("decimal(20,0)")).withColumn(
        "_h2", _null_safe_hash(TRAIN_CONTENT, "b").cast("decimal(20,0)")
    )
    files = stored(hashed.groupBy("file_name").agg(
        F.max("file_time").alias("file_time"),
        F.count(F.lit(1)).alias("ROWS"),
        F.sum("_h1").alias("_s1"),
        F.sum("_h2").alias("_s2"),
    ), "file-fingerprints")
    alike = files.groupBy("ROWS", "_s1", "_s2").agg(
        F.min(F.struct("file_time", "file_name")).alias("_first"), F.count(F.lit(1)).alias("_files")
    ).where("_files > 1")
    candidates = files.join(alike, ["ROWS", "_s1", "_s2"]).select(
        "file_name", "file_time", "ROWS", F.col("_first.file_name").alias("_first"))

    counts = rows.drop("file_time").join(candidates.select("file_name", "_first"), "file_name").groupBy(
        "_first", "file_name", *TRAIN_CONTENT).agg(F.count(F.lit(1)).alias("_n"))
    same_row = Window.partitionBy("_first", *TRAIN_CONTENT)
    compared = counts.withColumn("_wanted", F.max(F.when(F.col("file_name") == F.col("_first"), F.col("_n"))).over(same_row))
    # As many rows as the first file, all of them among its rows as often as there: the same rows.
    differing = compared.where(~F.col("_n").eqNullSafe(F.col("_wanted"))).select("file_name").distinct()
    same = stored(candidates.join(differing, "file_name", "left_anti"), "equal-files")
    a, b = same.alias("a"), same.alias("b")
    later = F.struct("a.file_time", "a.file_name") > F.struct("b.file_time", "b.file_name")
    return a.join(b, (F.col("a._first") == F.col("b._first")) & later).select(
        F.col("a.file_name").alias("RESENT"), F.col("b.file_name").alias("ORIGINAL"), F.col("a.ROWS"))


def promo_flag_coverage_by_month(train_rows: DataFrame) -> DataFrame:
    """Per month: rows, readable promotion flags, true flags and unreadable flags."""
    t = rf.empty_to_null
    flag = rf.parse_flag(t("onpromotion"))
    rows = train_rows.select(
        rf.month_start(rf.parse_date(t("date"))).alias("MONTH"),
        flag.alias("_flag"),
        (t("onpromotion").isNotNull() & flag.isNull()).alias("_unreadable"),
    ).where(F.col("MONTH").isNotNull())
    out = rows.groupBy("MONTH").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.count("_flag").alias("KNOWN"),
        F.count(F.when(F.col("_flag"), F.lit(1))).alias("PROMO"),
        F.count(F.when(F.col("_unreadable"), F.lit(1))).alias("UNREADABLE"),
    )
    return out.withColumn("KNOWN_SHARE", F.col("KNOWN") / F.col("ROWS"))


def holiday_priority_ties(holiday_rows: DataFrame) -> DataFrame:
    """Dates whose best-ranked holiday rows differ, so the staged choice is open."""
    typed = staging.typed_holidays(holiday_rows)
    w = Window.partitionBy("DATE")
    best = typed.withColumn("BEST_RANK", F.min("LOCALE_RANK").over(w)).where(
        F.col("LOCALE_RANK") == F.col("BEST_RANK")
    )
    distinct_rows = best.select("BEST_RANK", *staging.HOLIDAY_COLUMNS).distinct()
    work_day = F.col("TYPE").isNull() | (F.col("TYPE") == config.WORK_DAY)
    out = distinct_rows.groupBy("DATE").agg(
        F.first("BEST_RANK").cast("int").alias("BEST_RANK"),
        F.count(F.lit(1)).alias("CANDIDATES"),
        F.max(work_day).alias("WORK_DAY_POSSIBLE"),
    )
    return out.where(F.col("CANDIDATES") > 1)


def item_attribute_changes(staged_items: DataFrame) -> DataFrame:
    """Items whose family, class or perishable flag changed between deliveries."""
    typed = mart.typed_items(staged_items)
    changes = attribute_changes(
        typed, "ITEM_KEY", "FILE_NAME", "FILE_TIME",
        [("FAMILY", "family"), ("CLASS", "class"), ("PERISHABLE", "perishable")],
    )
    return changes.select("ITEM_KEY", "FILE_NAME", "CHANGED")


def store_attribute_changes(staged_stores: DataFrame) -> DataFrame:
    """Stores whose city, state, type or cluster changed between JSON deliveries."""
    rows = staged_stores.where(F.col("STORE_NBR").isNotNull())
    return attribute_changes(
        rows, "STORE_NBR", "FILE_NAME", "FILE_TIME",
        [("CITY", "city"), ("STATE", "state"), ("TYPE", "type"), ("CLUSTER", "cluster")],
    )


def orphan_fact_keys(fact_sales: DataFrame) -> DataFrame:
    """Sales fact rows that found no date, store or item, per dimension and raw value."""
    misses = F.array(
        F.struct(F.lit("date").alias("DIMENSION"), F.date_format("DATE", "yyyy-MM-dd").alias("RAW_VALUE"),
                 (F.col("DATE_KEY") == -1).alias("_miss")),
        F.struct(F.lit("store").alias("DIMENSION"), F.col("STORE_NBR").cast("string").alias("RAW_VALUE"),
                 (F.col("STORE_KEY") == -1).alias("_miss")),
        F.struct(F.lit("item").alias("DIMENSION"), F.col("ITEM_NBR").alias("RAW_VALUE"),
                 (F.col("ITEM_KEY") == -1).alias("_miss")),
    )
    exploded = fact_sales.select(F.explode(misses).alias("_m")).select("_m.*").where("_miss")
    return exploded.groupBy("DIMENSION", "RAW_VALUE").agg(F.count(F.lit(1)).alias("ROWS"))


def events_unknown_keys(current_events: DataFrame, dim_stores: DataFrame, dim_items: DataFrame) -> DataFrame:
    """Forecast-horizon rows whose store or item is missing from the dimensions."""
    stores = dim_stores.select(F.col("STORE_KEY").alias("STORE_NBR"), F.lit(True).alias("STORE_KNOWN"))
    items = dim_items.select("ITEM_KEY", F.lit(True).alias("ITEM_KNOWN"))
    joined = current_events.join(stores, "STORE_NBR", "left").join(items, "ITEM_KEY", "left")
    out = joined.select(
        "ID", "DATE", "STORE_NBR", "ITEM_KEY",
        F.coalesce("STORE_KNOWN", F.lit(False)).alias("STORE_KNOWN"),
        F.coalesce("ITEM_KNOWN", F.lit(False)).alias("ITEM_KNOWN"),
    )
    return out.where(~(F.col("STORE_KNOWN") & F.col("ITEM_KNOWN")))


def cold_start_pairs(current_events: DataFrame, sales: DataFrame) -> DataFrame:
    """Store-item pairs to forecast with no sales history, and whether the item sells elsewhere."""
    pairs = current_events.where(F.col("STORE_NBR").isNotNull() & F.col("ITEM_KEY").isNotNull()).groupBy(
        "STORE_NBR", "ITEM_KEY"
    ).agg(F.count(F.lit(1)).alias("EVENT_ROWS"))
    sold_pairs = stored(sales.select("STORE_NBR", "ITEM_KEY").distinct(), "sold-pairs")
    sold_items = sold_pairs.select("ITEM_KEY").distinct().withColumn("ITEM_SOLD_ELSEWHERE", F.lit(True))
    cold = pairs.join(sold_pairs, ["STORE_NBR", "ITEM_KEY"], "left_anti").join(sold_items, "ITEM_KEY", "left")
    return cold.select(
        "STORE_NBR", "ITEM_KEY", "EVENT_ROWS", F.coalesce("ITEM_SOLD_ELSEWHERE", F.lit(False)).alias("ITEM_SOLD_ELSEWHERE")
    )


def event_promo_share_by_store_day(current_events: DataFrame) -> DataFrame:
    """Share of forecast-horizon items on promotion per store and day."""
    rows = current_events.where(F.col("DATE").isNotNull() & F.col("STORE_NBR").isNotNull())
    out = rows.groupBy("DATE", "STORE_NBR").agg(
        F.count(F.lit(1)).alias("ITEMS"),
        F.count(F.when(F.col("PROMO"), F.lit(1))).alias("PROMO_ITEMS"),
        F.count(F.when(F.col("PROMO").isNull(), F.lit(1))).alias("UNKNOWN"),
    )
    known = F.col("ITEMS") - F.col("UNKNOWN")
    return out.withColumn("SHARE", F.when(known != 0, F.col("PROMO_ITEMS") / known))


def sample_train_rows_by_store(sales: DataFrame, fraction: float = 0.01, seed: int = 20240701) -> DataFrame:
    """A repeatable Bernoulli sample of current sales rows, the same rate in every store."""
    return bernoulli_sample(sales, fraction, seed, ["ID"])


def traffic_anomalies(fact_transactions: DataFrame, factor: float = 3.0) -> DataFrame:
    """Store-days whose transaction count is far from the store's norm for that weekday.

    EXPECTED is the median count of the store on the same ISO weekday over all its
    counted days; a day is flagged when its count exceeds `factor` times EXPECTED or
    falls below EXPECTED / `factor` (mis-keyed counts such as '1.204,00' read as
    120400 stand out this way). RATIO is the count divided by EXPECTED.
    """
    counted = fact_transactions.where(F.col("TRANSACTIONS").isNotNull()).withColumn(
        "ISO_WEEKDAY", rf.iso_weekday("DATE")
    )
    norms = counted.groupBy("STORE_NBR", "ISO_WEEKDAY").agg(F.median("TRANSACTIONS").alias("EXPECTED"))
    scored = counted.join(norms, ["STORE_NBR", "ISO_WEEKDAY"]).where(F.col("EXPECTED") > 0).withColumn(
        "RATIO", F.col("TRANSACTIONS") / F.col("EXPECTED")
    )
    flagged = scored.where((F.col("RATIO") > factor) | (F.col("RATIO") < 1.0 / factor))
    return flagged.select("DATE", "STORE_NBR", "TRANSACTIONS", F.col("EXPECTED").cast("double"), "RATIO")
