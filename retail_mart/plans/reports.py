"""Sales reports over the star schema.

Inputs are current sales rows (`mart.sales_rows`), the dimensions and the
transactions fact. Every report aggregates before it windows or joins, so the
flagship store's share of raw rows is absorbed by map-side partial aggregation
and windows only see per-store or per-item totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_mart import functions as rf
from retail_mart.plans import mart
from retail_mart.session import stored

UNITS_TYPE = "decimal(28,3)"


def _units(c: str = "UNIT_SALES"):
    return F.sum(c).cast(UNITS_TYPE)


def _ratio(num, den):
    """num / den as double, NULL when den is NULL or 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def store_days(sales: DataFrame) -> DataFrame:
    """Units per store and day with sales rows: STORE_NBR, DATE, UNITS."""
    return sales.groupBy("STORE_NBR", "DATE").agg(_units().alias("UNITS"))


def daily_sales_by_store(sales: DataFrame) -> DataFrame:
    """Units, distinct items and rows per store and day."""
    return sales.groupBy("DATE", "STORE_NBR").agg(
        _units().alias("UNITS"),
        F.countDistinct("ITEM_KEY").alias("ITEMS"),
        F.count(F.lit(1)).alias("LINES"),
    )


def sales_by_state_family_holiday(sales: DataFrame, dim_stores: DataFrame, dim_items: DataFrame,
                                  dim_date: DataFrame) -> DataFrame:
    """Units and rows by store state, item family and holiday flag; unmatched rows kept."""
    joined = (
        sales.join(dim_stores.select(F.col("STORE_KEY").alias("STORE_NBR"), "STATE"), "STORE_NBR", "left")
        .join(dim_items.select("ITEM_KEY", "FAMILY"), "ITEM_KEY", "left")
        .join(dim_date.select("DATE", "IS_HOLIDAY"), "DATE", "left")
        .withColumn("IS_HOLIDAY", F.coalesce("IS_HOLIDAY", F.lit(False)))
    )
    return joined.groupBy("STATE", "FAMILY", "IS_HOLIDAY").agg(
        _units().alias("UNITS"), F.count(F.lit(1)).alias("LINES")
    )


def sales_cube_family_promo_holiday(sales: DataFrame, dim_items: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Units over all eight groupings of family, promotion flag and holiday flag.

    Sales rows are first summed per (family, promotion, holiday) combination;
    the cube then expands only those few combinations, not every sales row.
    """
    joined = (
        sales.join(dim_items.select("ITEM_KEY", "FAMILY"), "ITEM_KEY", "left")
        .join(dim_date.select("DATE", "IS_HOLIDAY"), "DATE", "left")
        .withColumn("IS_HOLIDAY", F.coalesce("IS_HOLIDAY", F.lit(False)))
    )
    combos = joined.groupBy("FAMILY", "ONPROMOTION", "IS_HOLIDAY").agg(
        F.sum("UNIT_SALES").alias("_u"), F.count(F.lit(1)).alias("_n")
    )
    cube = combos.cube("FAMILY", "ONPROMOTION", "IS_HOLIDAY").agg(
        F.grouping("FAMILY").alias("_gf"),
        F.grouping("ONPROMOTION").alias("_gp"),
        F.grouping("IS_HOLIDAY").alias("_gh"),
        _units("_u").alias("UNITS"),
        F.sum("_n").cast("bigint").alias("LINES"),
    )
    return cube.select(
        "FAMILY",
        "ONPROMOTION",
        "IS_HOLIDAY",
        (F.col("_gf") == 1).alias("G_FAMILY"),
        (F.col("_gp") == 1).alias("G_PROMO"),
        (F.col("_gh") == 1).alias("G_HOLIDAY"),
        "UNITS",
        "LINES",
    )


def weekly_sales_rollup(sales: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Weekly units rolled up store -> city -> state -> all stores."""
    stores = dim_stores.select(F.col("STORE_KEY").alias("STORE_NBR"), "STATE", "CITY")
    weekly = (
        sales.withColumn("WEEK", rf.week_start("DATE"))
        .groupBy("WEEK", "STORE_NBR")
        .agg(F.sum("UNIT_SALES").alias("UNITS"))
        .join(stores, "STORE_NBR", "left")
    )
    sets = [["WEEK", "STATE", "CITY", "STORE_NBR"], ["WEEK", "STATE", "CITY"], ["WEEK", "STATE"], ["WEEK"]]
    rolled = weekly.groupingSets(sets, "WEEK", "STATE", "CITY", "STORE_NBR").agg(
        F.grouping_id().alias("_gid"),
        _units("UNITS").alias("UNITS"),
    )
    level = (
        F.when(F.col("_gid") == 0, "store")
        .when(F.col("_gid") == 1, "city")
        .when(F.col("_gid") == 3, "state")
        .otherwise("all")
    )
    return rolled.select("WEEK", level.alias("LEVEL"), "STATE", "CITY", "STORE_NBR", "UNITS")


def monthly_growth_by_store(sales: DataFrame) -> DataFrame:
    """Month-over-month change in units per store; a missing month is not bridged."""
    monthly = sales.withColumn("MONTH", rf.month_start("DATE")).groupBy("STORE_NBR", "MONTH").agg(
        _units().alias("UNITS")
    )
    w = Window.partitionBy("STORE_NBR").orderBy("MONTH")
    prev_month = F.lag("MONTH").over(w)
    prev_units = F.lag("UNITS").over(w)
    out = monthly.withColumn(
        "PREV_UNITS", F.when(prev_month == F.add_months("MONTH", -1), prev_units).cast(UNITS_TYPE)
    )
    growth = _ratio(F.col("UNITS") - F.col("PREV_UNITS"), F.col("PREV_UNITS"))
    return out.select("STORE_NBR", "MONTH", "UNITS", "PREV_UNITS", growth.alias("GROWTH"))


def rolling_7day_item_sales(sales: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day units per store and item, for each day the item sold."""
    daily = sales.groupBy("STORE_NBR", "ITEM_KEY", "DATE").agg(_units().alias("UNITS"))
    w = (
        Window.partitionBy("STORE_NBR", "ITEM_KEY")
        .orderBy(F.unix_date("DATE"))
        .rangeBetween(-6, 0)
    )
    out = daily.withColumn("UNITS_7D", F.sum("UNITS").over(w).cast(UNITS_TYPE)).withColumn(
        "DAYS_7D", F.count(F.lit(1)).over(w).cast("int")
    )
    return out.select(
        "STORE_NBR", "ITEM_KEY", "DATE", "UNITS", "UNITS_7D", "DAYS_7D",
        (F.col("UNITS_7D").cast("double") / 7.0).alias("AVG_7D"),
    )


def store_item_first_last_sale(sales: DataFrame) -> DataFrame:
    """First and last sale date, active days and span per store and item."""
    out = sales.groupBy("STORE_NBR", "ITEM_KEY").agg(
        F.min("DATE").alias("FIRST_DATE"),
        F.max("DATE").alias("LAST_DATE"),
        F.countDistinct("DATE").alias("SALE_DAYS"),
    )
    return out.withColumn("SPAN_DAYS", (F.datediff("LAST_DATE", "FIRST_DATE") + 1).cast("int"))


def returns_by_store_month(sales: DataFrame) -> DataFrame:
    """Returned and sold units per store and month, and the returned share."""
    u = F.col("UNIT_SALES")
    monthly = sales.withColumn("MONTH", rf.month_start("DATE")).groupBy("STORE_NBR", "MONTH").agg(
        F.coalesce(-F.sum(F.when(u < 0, u)), F.lit(0)).cast(UNITS_TYPE).alias("RETURNED"),
        F.coalesce(F.sum(F.when(u > 0, u)), F.lit(0)).cast(UNITS_TYPE).alias("SOLD"),
        F.count(F.when(u < 0, F.lit(1))).alias("RETURN_LINES"),
    )
    return monthly.withColumn("RETURN_SHARE", _ratio(F.col("RETURNED"), F.col("SOLD")))


def top_items_per_store(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k items with most units in each store (ties by item key)."""
    per_item = sales.groupBy("STORE_NBR", "ITEM_KEY").agg(_units().alias("UNITS"))
    w = Window.partitionBy("STORE_NBR").orderBy(F.col("UNITS").desc(), F.col("ITEM_KEY").asc())
    ranked = per_item.withColumn("RANK", F.row_number().over(w)).where(F.col("RANK") <= k)
    return ranked.select("STORE_NBR", "RANK", "ITEM_KEY", "UNITS")


def top_stores_per_state(sales: DataFrame, dim_stores: DataFrame, k: int = 3) -> DataFrame:
    """The k stores with most units in each state (ties by store number)."""
    per_store = sales.groupBy("STORE_NBR").agg(_units().alias("UNITS"))
    stores = dim_stores.where(F.col("STATE").isNotNull()).select(F.col("STORE_KEY").alias("STORE_NBR"), "STATE")
    w = Window.partitionBy("STATE").orderBy(F.col("UNITS").desc(), F.col("STORE_NBR").asc())
    ranked = per_store.join(stores, "STORE_NBR").withColumn("RANK", F.row_number().over(w))
    return ranked.where(F.col("RANK") <= k).select("STATE", "RANK", "STORE_NBR", "UNITS")


def item_sales_rank_in_family(sales: DataFrame, dim_items: DataFrame) -> DataFrame:
    """Dense rank of each item's units within its family, and its share of the family."""
    per_item = sales.groupBy("ITEM_KEY").agg(_units().alias("UNITS"))
    joined = per_item.join(dim_items.select("ITEM_KEY", "FAMILY"), "ITEM_KEY")
    by_family = Window.partitionBy("FAMILY")
    ranked = joined.withColumn(
        "DENSE_RANK", F.dense_rank().over(by_family.orderBy(F.col("UNITS").desc())).cast("int")
    ).withColumn("SHARE", _ratio(F.col("UNITS"), F.sum("UNITS").over(by_family)))
    return ranked.select("FAMILY", "ITEM_KEY", "UNITS", "DENSE_RANK", "SHARE")


def perishable_sales_share_by_store(sales: DataFrame, dim_items: DataFrame) -> DataFrame:
    """Share of each store's yearly units that are perishable goods."""
    items = dim_items.where(F.col("PERISHABLE").isNotNull()).select("ITEM_KEY", "PERISHABLE")
    joined = sales.join(items, "ITEM_KEY").withColumn("YEAR", F.year("DATE"))
    out = joined.groupBy("STORE_NBR", "YEAR").agg(
        F.coalesce(F.sum(F.when(F.col("PERISHABLE"), F.col("UNIT_SALES"))), F.lit(0))
        .cast(UNITS_TYPE).alias("PERISHABLE_UNITS"),
        _units().alias("ALL_UNITS"),
    )
    return out.withColumn("SHARE", _ratio(F.col("PERISHABLE_UNITS"), F.col("ALL_UNITS")))


def promo_lift_by_family(sales: DataFrame, dim_items: DataFrame) -> DataFrame:
    """Average units per row on and off promotion per family, and their ratio."""
    rows = sales.where(F.col("ONPROMOTION").isNotNull()).join(dim_items.select("ITEM_KEY", "FAMILY"), "ITEM_KEY")
    u, promo = F.col("UNIT_SALES"), F.col("ONPROMOTION")
    out = rows.groupBy("FAMILY").agg(
        F.sum(F.when(promo, u)).alias("_ps"),
        F.count(F.when(promo, F.lit(1))).alias("PROMO_LINES"),
        F.sum(F.when(~promo, u)).alias("_bs"),
        F.count(F.when(~promo, F.lit(1))).alias("BASE_LINES"),
    )
    avg_promo = _ratio(F.col("_ps"), F.col("PROMO_LINES"))
    avg_base = _ratio(F.col("_bs"), F.col("BASE_LINES"))
    out = out.withColumn("AVG_PROMO", avg_promo).withColumn("AVG_BASE", avg_base)
    return out.select(
        "FAMILY", "AVG_PROMO", "AVG_BASE", _ratio(F.col("AVG_PROMO"), F.col("AVG_BASE")).alias("LIFT"),
        "PROMO_LINES", "BASE_LINES",
    )


def holiday_vs_normal_sales_by_store(sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Average daily store units on holiday dates versus other calendar dates."""
    days = store_days(sales).join(dim_date.select("DATE", "IS_HOLIDAY"), "DATE")
    hol = F.col("IS_HOLIDAY")
    return days.groupBy("STORE_NBR").agg(
        F.avg(F.when(hol, F.col("UNITS")).cast("double")).alias("HOLIDAY_AVG"),
        F.avg(F.when(~hol, F.col("UNITS")).cast("double")).alias("NORMAL_AVG"),
        F.count(F.when(hol, F.lit(1))).alias("HOLIDAY_DAYS"),
        F.count(F.when(~hol, F.lit(1))).alias("NORMAL_DAYS"),
    )


def store_type_cluster_daily_sales(sales: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Average daily units per store for each store type and cluster."""
    stores = dim_stores.select(F.col("STORE_KEY").alias("STORE_NBR"), "TYPE", "CLUSTER")
    days = store_days(sales).join(stores, "STORE_NBR")
    return days.groupBy("TYPE", "CLUSTER").agg(
        F.countDistinct("STORE_NBR").alias("STORES"),
        F.count(F.lit(1)).alias("STORE_DAYS"),
        F.avg(F.col("UNITS").cast("double")).alias("AVG_DAILY_UNITS"),
    )


def sales_per_transaction(sales: DataFrame, fact_transactions: DataFrame) -> DataFrame:
    """Units per customer transaction for store-days with sales and a positive count."""
    counts = fact_transactions.where(F.col("TRANSACTIONS") > 0).select("DATE", "STORE_NBR", "TRANSACTIONS")
    days = store_days(sales).join(counts, ["DATE", "STORE_NBR"])
    return days.select(
        "DATE", "STORE_NBR", "UNITS", "TRANSACTIONS",
        _ratio(F.col("UNITS"), F.col("TRANSACTIONS")).alias("UNITS_PER_TRANSACTION"),
    )


def avg_basket_by_weekday(per_transaction: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Average transactions and units per transaction by store type and ISO weekday."""
    stores = dim_stores.select(F.col("STORE_KEY").alias("STORE_NBR"), "TYPE")
    rows = per_transaction.join(stores, "STORE_NBR", "left").withColumn("ISO_WEEKDAY", rf.iso_weekday("DATE"))
    out = rows.groupBy("TYPE", "ISO_WEEKDAY").agg(
        F.count(F.lit(1)).alias("STORE_DAYS"),
        F.avg("TRANSACTIONS").cast("double").alias("AVG_TRANSACTIONS"),
        F.sum("UNITS").alias("_u"),
        F.sum("TRANSACTIONS").alias("_t"),
    )
    return out.select(
        "TYPE", "ISO_WEEKDAY", "STORE_DAYS", "AVG_TRANSACTIONS",
        _ratio(F.col("_u"), F.col("_t")).alias("AVG_UNITS_PER_TRANSACTION"),
    )


def transactions_without_sales(sales: DataFrame, fact_transactions: DataFrame) -> DataFrame:
    """Store-days with a transaction count but no sales, or sales but no count."""
    counted = fact_transactions.select("DATE", "STORE_NBR", "TRANSACTIONS", F.lit(True).alias("_c"))
    sold = store_days(sales).withColumn("_s", F.lit(True))
    both = counted.join(sold, ["DATE", "STORE_NBR"], "full_outer")
    only = both.where(F.col("_c").isNull() | F.col("_s").isNull())
    side = F.when(F.col("_s").isNull(), "transactions_only").otherwise("sales_only")
    return only.select(
        "DATE", "STORE_NBR", side.alias("SIDE"),
        F.when(F.col("_s").isNull(), F.col("TRANSACTIONS")).alias("TRANSACTIONS"),
        F.when(F.col("_c").isNull(), F.col("UNITS")).alias("UNITS"),
    )


def store_opening_dates(sales: DataFrame, fact_transactions: DataFrame) -> DataFrame:
    """First and last reporting day per store in the transactions feed and in sales."""
    counted = fact_transactions.groupBy("STORE_NBR").agg(
        F.min("DATE").alias("FIRST_COUNT_DATE"), F.max("DATE").alias("LAST_COUNT_DATE")
    )
    sold = sales.groupBy("STORE_NBR").agg(F.min("DATE").alias("FIRST_SALE_DATE"), F.max("DATE").alias("LAST_SALE_DATE"))
    out = counted.join(sold, "STORE_NBR", "full_outer")
    return out.select("STORE_NBR", "FIRST_COUNT_DATE", "LAST_COUNT_DATE", "FIRST_SALE_DATE", "LAST_SALE_DATE")


def store_missing_days(fact_transactions: DataFrame) -> DataFrame:
    """Runs of consecutive days without a transaction count inside each store's span."""
    days = fact_transactions.select("STORE_NBR", "DATE").distinct()
    w = Window.partitionBy("STORE_NBR").orderBy("DATE")
    with_prev = days.withColumn("_prev", F.lag("DATE").over(w))
    gaps = with_prev.where(F.datediff("DATE", "_prev") > 1)
    return gaps.select(
        "STORE_NBR",
        F.date_add("_prev", 1).alias("GAP_START"),
        F.date_sub("DATE", 1).alias("GAP_END"),
        (F.datediff("DATE", "_prev") - 1).cast("int").alias("DAYS"),
    )


def store_holidays(staged_holidays: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Which staged holiday applies to which store on each date.

    National rows apply to every store, regional rows to stores of the named
    state, local rows to stores of the named city (names compared ignoring case
    and outer spaces). Written as one equi-join on (scope, place): each store
    offers one key per scope, so no cross product is formed beyond the output.
    """
    def norm(c):
        return F.lower(F.trim(c))

    scope_keys = F.array(
        F.struct(F.lit("National").alias("SCOPE"), F.lit("").alias("PLACE")),
        F.struct(F.lit("Regional").alias("SCOPE"), norm(F.col("STATE")).alias("PLACE")),
        F.struct(F.lit("Local").alias("SCOPE"), norm(F.col("CITY")).alias("PLACE")),
    )
    stores = dim_stores.select("STORE_KEY", F.explode(scope_keys).alias("_k")).select(
        "STORE_KEY", "_k.SCOPE", "_k.PLACE"
    ).where(F.col("PLACE").isNotNull())
    holidays = staged_holidays.where(
        F.col("DATE").isNotNull() & F.col("LOCALE").isin("National", "Regional", "Local")
    ).select(
        "DATE", "TYPE", "LOCALE", "DESCRIPTION",
        F.col("LOCALE").alias("SCOPE"),
        F.when(F.col("LOCALE") == "National", F.lit("")).otherwise(norm(F.col("LOCALE_NAME"))).alias("PLACE"),
    )
    joined = holidays.join(stores, ["SCOPE", "PLACE"])
    return joined.select("DATE", "STORE_KEY", "TYPE", "LOCALE", "DESCRIPTION")


def holiday_effect_by_type(sales: DataFrame, applying: DataFrame) -> DataFrame:
    """Average daily store units by the type of holiday applying that day, against none."""
    days = store_days(sales).join(
        applying.select("DATE", F.col("STORE_KEY").alias("STORE_NBR"), F.col("TYPE").alias("_type")),
        ["DATE", "STORE_NBR"],
        "left",
    )
    typed = days.withColumn("HOLIDAY_TYPE", F.coalesce("_type", F.lit("none")))
    out = typed.groupBy("HOLIDAY_TYPE").agg(
        F.count(F.lit(1)).alias("STORE_DAYS"), F.avg(F.col("UNITS").cast("double")).alias("AVG_UNITS")
    )
    # One row per holiday type: a handful of rows, so a single-partition window is cheap.
    none_avg = F.max(F.when(F.col("HOLIDAY_TYPE") == "none", F.col("AVG_UNITS"))).over(Window.partitionBy())
    return out.withColumn("RATIO_TO_NONE", _ratio(F.col("AVG_UNITS"), none_avg))


def family_item_counts(dim_items: DataFrame) -> DataFrame:
    """Items, perishable items and items of unknown perishability per family."""
    p = F.col("PERISHABLE")
    return dim_items.groupBy("FAMILY").agg(
        F.count(F.lit(1)).alias("ITEMS"),
        F.count(F.when(p, F.lit(1))).alias("PERISHABLE_ITEMS"),
        F.count(F.when(p.isNull(), F.lit(1))).alias("UNKNOWN_PERISHABLE"),
    )


def approx_distinct_items_per_store_month(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct items per store and month (at least 1)."""
    out = sales.withColumn("MONTH", rf.month_start("DATE")).groupBy("STORE_NBR", "MONTH").agg(
        F.approx_count_distinct("ITEM_KEY", rsd).alias("_n")
    )
    return out.select("STORE_NBR", "MONTH", F.greatest(F.col("_n"), F.lit(1)).cast("bigint").alias("ITEMS_APPROX"))


def approx_sales_quantiles_by_family(sales: DataFrame, dim_items: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of units per row per family."""
    rows = sales.join(dim_items.select("ITEM_KEY", "FAMILY"), "ITEM_KEY")
    q = F.percentile_approx(F.col("UNIT_SALES").cast("double"), [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("FAMILY").agg(q.alias("_q"), F.count(F.lit(1)).alias("LINES"))
    return out.select(
        "FAMILY", F.col("_q")[0].alias("P50"), F.col("_q")[1].alias("P90"), F.col("_q")[2].alias("P99"), "LINES"
    )


def heavy_hitter_items(sales: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Items on at least `threshold` of all sales rows, with their row counts and shares.

    Counts are exact: a per-item count combines map-side to one row per item
    and task, cheaper than a sketch and within any error bound. The per-item
    counts are stored once and summed to the total, which is one number.
    """
    per_item = stored(sales.groupBy("ITEM_KEY").agg(F.count(F.lit(1)).alias("ROWS_APPROX")), "item-rows")
    total = per_item.agg(F.sum("ROWS_APPROX")).first()[0] or 0
    hot = per_item.where(F.col("ROWS_APPROX") >= F.lit(threshold * total))
    return hot.select("ITEM_KEY", "ROWS_APPROX", (F.col("ROWS_APPROX") / F.lit(total)).alias("SHARE_APPROX"))


def store_history(staged_stores: DataFrame) -> DataFrame:
    """One row per store and JSON delivery holding it, valid until the store's next delivery.

    VALID_FROM is the delivery's arrival time and VALID_TO the arrival of the
    store's next delivery (NULL for the current row), so the attributes a store
    had at any time are the row whose interval holds that time. Several rows
    for a store in one delivery resolve as in the store dimension (greatest
    attribute values win).
    """
    rows = staged_stores.where(F.col("STORE_NBR").isNotNull())
    per_file = rows.groupBy("STORE_NBR", "FILE_NAME", "FILE_TIME").agg(
        F.max(F.struct("CITY", "STATE", "TYPE", "CLUSTER")).alias("_a")
    )
    w = Window.partitionBy("STORE_NBR").orderBy("FILE_TIME", "FILE_NAME")
    return per_file.select(
        F.col("STORE_NBR").alias("STORE_KEY"),
        "_a.CITY", "_a.STATE", "_a.TYPE",
        F.col("_a.CLUSTER").try_cast("int").alias("CLUSTER"),
        F.col("FILE_TIME").alias("VALID_FROM"),
        F.lead("FILE_TIME").over(w).alias("VALID_TO"),
        "FILE_NAME",
    )


def sales_by_cluster_week(sales: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Weekly units per store cluster and the cluster's share of the week's units.

    Stores missing from the dimension form a cluster of their own (NULL).
    """
    clusters = dim_stores.select(F.col("STORE_KEY").alias("STORE_NBR"), "CLUSTER")
    weekly = (
        sales.withColumn("WEEK", rf.week_start("DATE"))
        .groupBy("WEEK", "STORE_NBR").agg(F.sum("UNIT_SALES").alias("_u"))
        .join(clusters, "STORE_NBR", "left")
        .groupBy("WEEK", "CLUSTER").agg(_units("_u").alias("UNITS"))
    )
    total = F.sum("UNITS").over(Window.partitionBy("WEEK"))
    return weekly.withColumn("SHARE", _ratio(F.col("UNITS"), total))


def item_history(staged_items: DataFrame) -> DataFrame:
    """One row per item and item-file delivery holding it, valid until the item's next delivery.

    Attributes are typed as in the item dimension; several rows for an item in
    one delivery resolve as there (greatest values win).
    """
    typed = mart.typed_items(staged_items)
    per_file = typed.groupBy("ITEM_KEY", "FILE_NAME", "FILE_TIME").agg(
        F.max(F.struct("FAMILY", "CLASS", "PERISHABLE")).alias("_a")
    )
    w = Window.partitionBy("ITEM_KEY").orderBy("FILE_TIME", "FILE_NAME")
    return per_file.select(
        "ITEM_KEY", "_a.FAMILY", "_a.CLASS", "_a.PERISHABLE",
        F.col("FILE_TIME").alias("VALID_FROM"),
        F.lead("FILE_TIME").over(w).alias("VALID_TO"),
        "FILE_NAME",
    )


def item_store_coverage(sales: DataFrame) -> DataFrame:
    """Per item and month: stores selling it, stores with any sale that month, and the share."""
    monthly = stored(sales.select("STORE_NBR", "ITEM_KEY", rf.month_start("DATE").alias("MONTH")).distinct(), "item-store-months")
    selling = monthly.groupBy("ITEM_KEY", "MONTH").agg(F.count("STORE_NBR").alias("STORES"))
    active = monthly.groupBy("MONTH").agg(F.countDistinct("STORE_NBR").alias("ACTIVE_STORES"))
    out = selling.join(active, "MONTH")
    return out.select("ITEM_KEY", "MONTH", "STORES", "ACTIVE_STORES",
                      (F.col("STORES") / F.col("ACTIVE_STORES")).alias("SHARE"))


def holiday_lead_lag_sales(sales: DataFrame, staged_holidays: DataFrame, days: int = 7) -> DataFrame:
    """Average store-day units on each day from `days` before to `days` after a national holiday.

    OFFSET is the day's distance from the holiday (0 is the holiday itself); a
    store-day near two holidays counts once for each. The holiday list is small,
    so its days are expanded before the equi-join with the store-days.
    """
    national = staged_holidays.where((F.col("LOCALE") == "National") & F.col("DATE").isNotNull())
    offsets = national.select(
        F.col("DATE").alias("HOLIDAY"), F.explode(F.sequence(F.lit(-days), F.lit(days))).alias("OFFSET")
    )
    around = offsets.select("OFFSET", F.date_add("HOLIDAY", F.col("OFFSET")).alias("DATE"))
    joined = store_days(sales).join(around, "DATE")
    return joined.groupBy("OFFSET").agg(
        F.count(F.lit(1)).alias("STORE_DAYS"), F.avg(F.col("UNITS").cast("double")).alias("AVG_UNITS")
    )


def promo_response_by_store(sales: DataFrame) -> DataFrame:
    """Average units per sales row on and off promotion for each store, and their ratio."""
    rows = sales.where(F.col("ONPROMOTION").isNotNull())
    u, promo = F.col("UNIT_SALES"), F.col("ONPROMOTION")
    out = rows.groupBy("STORE_NBR").agg(
        F.sum(F.when(promo, u)).alias("_ps"),
        F.count(F.when(promo, F.lit(1))).alias("PROMO_LINES"),
        F.sum(F.when(~promo, u)).alias("_bs"),
        F.count(F.when(~promo, F.lit(1))).alias("BASE_LINES"),
    )
    out = out.withColumn("AVG_PROMO", _ratio(F.col("_ps"), F.col("PROMO_LINES"))).withColumn(
        "AVG_BASE", _ratio(F.col("_bs"), F.col("BASE_LINES"))
    )
    return out.select(
        "STORE_NBR", "AVG_PROMO", "AVG_BASE", _ratio(F.col("AVG_PROMO"), F.col("AVG_BASE")).alias("LIFT"),
        "PROMO_LINES", "BASE_LINES",
    )


def stockout_gaps(sales: DataFrame, min_days: int = 3, min_coverage: float = 0.8) -> DataFrame:
    """Likely stock-outs: runs of days a usually-daily store-item pair has no sales row.

    A pair counts as usually daily when it sold on at least `min_coverage` of the
    days from its first to its last sale; a gap is a run of at least `min_days`
    consecutive days inside that span without a sale. Windows run per pair over
    its sale days, bounded by the calendar.
    """
    days = sales.select("STORE_NBR", "ITEM_KEY", "DATE").distinct()
    pair = Window.partitionBy("STORE_NBR", "ITEM_KEY")
    ordered = pair.orderBy("DATE")
    with_span = days.withColumn("_n", F.count(F.lit(1)).over(pair)).withColumn(
        "_span", F.datediff(F.max("DATE").over(pair), F.min("DATE").over(pair)) + 1
    ).withColumn("_prev", F.lag("DATE").over(ordered))
    gaps = with_span.where(
        (F.col("_n") >= F.lit(min_coverage) * F.col("_span")) & (F.datediff("DATE", "_prev") - 1 >= min_days)
    )
    return gaps.select(
        "STORE_NBR", "ITEM_KEY",
        F.date_add("_prev", 1).alias("GAP_START"),
        F.date_sub("DATE", 1).alias("GAP_END"),
        (F.datediff("DATE", "_prev") - 1).cast("int").alias("DAYS"),
    )
