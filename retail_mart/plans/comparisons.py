"""Reports that set two views of the same sales or stores side by side.

They explain why figures differ: sales before and after late deliveries, by an
item's class then and now, by a store's cluster before and after a change, over
stores that traded in both years, and the stores of two feeds.
"""

from __future__ import annotations

from pyspark.mllib.clustering import KMeans, KMeansModel
from pyspark.mllib.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_mart import functions as rf
from retail_mart.operators import latest_per_key, spread
from retail_mart.plans import mart
from retail_mart.plans.reports import UNITS_TYPE, _ratio, _units, item_history, store_days
from retail_mart.session import stored

#: Weekly files bring a day's sales up to this many days later.
DELIVERY_DAYS = 8


def late_row_impact_by_month(train_rows: DataFrame) -> DataFrame:
    """Per month, units after its first delivery and after all files, with the share of late rows in the change.

    A month's first delivery ends with the eighth day of the next month. Of the versions
    of a sale id that arrive between two such days only the last can count on either, so
    they are reduced to it first; a window over an id then sees at most one row a month.
    """
    arrived = rf.month_start(F.date_sub(rf.utc_day("FILE_TIME"), DELIVERY_DAYS))  # first month whose delivery held the row
    typed = mart.typed_train_rows(train_rows).where(F.col("ID").isNotNull()).withColumn("ARRIVED", arrived)
    versions = latest_per_key(spread(typed, ["ID"]), ["ID", "ARRIVED"], mart.DELIVERY_ORDER)
    of_id = Window.partitionBy("ID").orderBy("ARRIVED")
    versions = versions.select(
        "DATE", "STORE_NBR", "ITEM_KEY", "UNIT_SALES", "ARRIVED", rf.month_start("DATE").alias("MONTH"),
        F.first("ARRIVED").over(of_id).alias("_first"), F.lead("ARRIVED").over(of_id).alias("_next"))
    next_version = F.col("_next")
    rows = mart.sales_rows(versions).select(
        "MONTH", "UNIT_SALES",
        ((F.col("ARRIVED") <= F.col("MONTH")) & (next_version.isNull() | (next_version > F.col("MONTH")))).alias("_at_first"),
        next_version.isNull().alias("_final"),
        (next_version.isNull() & (F.col("_first") > F.col("MONTH"))).alias("_late"),
    ).where("_at_first or _final")

    def units_where(flag: str):
        return F.sum(F.when(F.col(flag), F.col("UNIT_SALES")).otherwise(0)).cast(UNITS_TYPE)

    out = rows.groupBy("MONTH").agg(
        units_where("_at_first").alias("FIRST_UNITS"), F.count_if("_late").alias("LATE_ROWS"),
        units_where("_late").alias("LATE_UNITS"), units_where("_final").alias("FINAL_UNITS"))
    change = F.col("FINAL_UNITS") - F.col("FIRST_UNITS")
    return out.select("MONTH", "FIRST_UNITS", "LATE_ROWS", "LATE_UNITS",
                      (change - F.col("LATE_UNITS")).cast(UNITS_TYPE).alias("CORRECTED_UNITS"), "FINAL_UNITS",
                      _ratio(change, F.col("FIRST_UNITS")).alias("CHANGE_SHARE"))


def class_sales_restated(sales: DataFrame, staged_items: DataFrame) -> DataFrame:
    """Units per item class, by the class an item had when sold and by its class today.

    Sales before an item's first delivery take its first class; items never delivered have
    a null class, which is a class of its own here. MOVED_IN and MOVED_OUT are the units
    that today's classes add to and take from a class.
    """
    item = Window.partitionBy("ITEM_KEY")
    by_time = item.orderBy("VALID_FROM", "FILE_NAME")
    versions = item_history(staged_items).select(
        "ITEM_KEY", F.col("CLASS").alias("CLASS_SOLD"),
        F.last("CLASS").over(by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("CLASS_TODAY"),
        F.when(F.row_number().over(by_time) > 1, rf.utc_day("VALID_FROM")).alias("_from"), rf.utc_day("VALID_TO").alias("_to"))
    item_days = sales.groupBy("ITEM_KEY", "DATE").agg(_units().alias("UNITS")).alias("s")
    holds = ((F.col("s.ITEM_KEY") == F.col("v.ITEM_KEY")) & (F.col("_from").isNull() | (F.col("DATE") >= F.col("_from")))
             & (F.col("_to").isNull() | (F.col("DATE") < F.col("_to"))))
    moves = item_days.join(versions.alias("v"), holds, "left").groupBy("CLASS_SOLD", "CLASS_TODAY").agg(_units("UNITS").alias("UNITS"))

    none, units = F.lit(0).cast(UNITS_TYPE), F.col("UNITS")
    moved = F.when(F.col("CLASS_SOLD").eqNullSafe(F.col("CLASS_TODAY")), none).otherwise(units)
    sides = F.array(
        F.struct(F.col("CLASS_SOLD").alias("CLASS"), units.alias("SOLD"), none.alias("TODAY"), none.alias("IN"), moved.alias("OUT")),
        F.struct(F.col("CLASS_TODAY").alias("CLASS"), none.alias("SOLD"), units.alias("TODAY"), moved.alias("IN"), none.alias("OUT")))
    return moves.select(F.inline(sides)).groupBy("CLASS").agg(
        _units("SOLD").alias("UNITS_WHEN_SOLD"), _units("TODAY").alias("UNITS_TODAY"),
        _units("IN").alias("MOVED_IN"), _units("OUT").alias("MOVED_OUT"))


def _cluster_deliveries(staged_stores: DataFrame) -> DataFrame:
    """One row per store and delivery that names its cluster, with the days it holds (`_to` exclusive, null: open)."""
    rows = staged_stores.select("STORE_NBR", "FILE_NAME", "FILE_TIME", F.col("CLUSTER").try_cast("int").alias("CLUSTER"))
    per_file = rows.where("STORE_NBR is not null and CLUSTER is not null").groupBy("STORE_NBR", "FILE_NAME", "FILE_TIME").agg(
        F.max("CLUSTER").alias("CLUSTER"))
    by_time = Window.partitionBy("STORE_NBR").orderBy("FILE_TIME", "FILE_NAME")
    return per_file.withColumn("_from", rf.utc_day("FILE_TIME")).select(
        "*", F.lead("_from").over(by_time).alias("_to"), F.lag("CLUSTER").over(by_time).alias("OLD_CLUSTER"))


def store_cluster_drift(sales: DataFrame, staged_stores: DataFrame) -> DataFrame:
    """Changes of a store's cluster, with the old and the new cluster's share of sales before and after.

    Before runs from the store's previous change (or first delivery), after until its next
    one. A period's units are the difference of two running totals, one series per cluster
    and one of all stores, so no period is expanded into its days.
    """
    deliveries = stored(_cluster_deliveries(staged_stores), "cluster-deliveries")
    by_time = Window.partitionBy("STORE_NBR").orderBy("FILE_TIME", "FILE_NAME")
    changes = deliveries.where("OLD_CLUSTER is null or OLD_CLUSTER <> CLUSTER").select(
        "STORE_NBR", "FILE_NAME", F.col("_from").alias("CHANGE_DATE"), "OLD_CLUSTER", F.col("CLUSTER").alias("NEW_CLUSTER"),
        F.lag("_from").over(by_time).alias("_start"), F.lead("_from").over(by_time).alias("_end"),
    ).where("OLD_CLUSTER is not null")

    in_cluster = ((F.col("s.STORE_NBR") == F.col("d.STORE_NBR")) & (F.col("DATE") >= F.col("_from"))
                  & (F.col("_to").isNull() | (F.col("DATE") < F.col("_to"))))
    days = store_days(sales).alias("s").join(deliveries.alias("d"), in_cluster, "left").select("DATE", "CLUSTER", "UNITS")
    # The null series holds all stores, those without a cluster included.
    series = days.select("DATE", "UNITS", F.explode(F.array_distinct(F.array("CLUSTER", F.lit(None)))).alias("SERIES")).groupBy(
        "SERIES", "DATE").agg(_units("UNITS").alias("UNITS"))

    ends = [("start", "_start"), ("change", "CHANGE_DATE"), ("end", "_end")]
    kinds = [("old", F.col("OLD_CLUSTER")), ("new", F.col("NEW_CLUSTER")), ("all", F.lit(None).cast("int"))]
    points = changes.select("STORE_NBR", "FILE_NAME", F.inline(F.array(*[
        F.struct(F.lit(f"{kind}_{end}").alias("POINT"), cluster.alias("SERIES"), F.col(day).alias("DATE"))
        for kind, cluster in kinds for end, day in ends])))
    # A point comes before its day's sales; an open end comes after all days.
    until = Window.partitionBy("SERIES").orderBy(F.col("DATE").asc_nulls_last(), F.col("POINT").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    totals = series.unionByName(points, allowMissingColumns=True).withColumn(
        "TOTAL", F.coalesce(F.sum("UNITS").over(until), F.lit(0))).where("POINT is not null")
    names = [f"{kind}_{end}" for kind, _ in kinds for end, _ in ends]
    wide = totals.groupBy("STORE_NBR", "FILE_NAME").agg(*[F.max(F.when(F.col("POINT") == n, F.col("TOTAL"))).alias(n) for n in names])

    def share(kind: str, first: str, last: str):
        return _ratio(F.col(f"{kind}_{last}") - F.col(f"{kind}_{first}"), F.col(f"all_{last}") - F.col(f"all_{first}"))

    return changes.join(wide, ["STORE_NBR", "FILE_NAME"]).select(
        "STORE_NBR", "FILE_NAME", "CHANGE_DATE", "OLD_CLUSTER", "NEW_CLUSTER",
        share("old", "start", "change").alias("OLD_BEFORE"), share("old", "change", "end").alias("OLD_AFTER"),
        share("new", "start", "change").alias("NEW_BEFORE"), share("new", "change", "end").alias("NEW_AFTER"))


def like_for_like_growth(sales: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Change in units on the same month a year earlier, per state, over stores that traded in both.

    A store's opening month never serves as the base, since it may be a part of a month:
    the store must have sold in some month before it too.
    """
    months = sales.groupBy("STORE_NBR", rf.month_start("DATE").alias("MONTH")).agg(_units().alias("UNITS"))
    number = F.year("MONTH") * 12 + F.month("MONTH")
    store = Window.partitionBy("STORE_NBR").orderBy("_month")
    months = months.withColumn("_month", number).select(
        "STORE_NBR", "MONTH", "UNITS", F.sum("UNITS").over(store.rangeBetween(-12, -12)).alias("_year_ago"),
        (F.first("_month").over(store) < F.col("_month") - 12).alias("_known"))
    comparable = F.col("_known") & F.col("_year_ago").isNotNull()
    states = dim_stores.select(F.col("STORE_KEY").alias("STORE_NBR"), "STATE")
    none = F.lit(0).cast(UNITS_TYPE)
    out = months.join(states, "STORE_NBR", "left").groupBy("STATE", "MONTH").agg(
        _units("UNITS").alias("ALL_UNITS"), F.count_if(comparable).alias("STORES"),
        F.sum(F.when(comparable, F.col("UNITS")).otherwise(none)).cast(UNITS_TYPE).alias("UNITS"),
        F.sum(F.when(comparable, F.col("_year_ago")).otherwise(none)).cast(UNITS_TYPE).alias("UNITS_YEAR_AGO"))
    return out.withColumn("GROWTH", _ratio(F.col("UNITS") - F.col("UNITS_YEAR_AGO"), F.col("UNITS_YEAR_AGO")))


def reconcile_store_feeds(staged_csv: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Stores that only one of the CSV and the JSON feed has, or whose attributes differ between them.

    Of several CSV rows for a store, each must agree with the JSON feed. Outer spaces don't
    count, and blank text is no value.
    """
    columns = ["CITY", "STATE", "TYPE", "CLUSTER"]

    def side(df: DataFrame, key: str, name: str) -> DataFrame:
        texts = [F.nullif(F.trim(c), F.lit("")).alias(f"{name}_{c}") for c in columns[:3]]
        return df.select(F.col(key).alias("STORE_NBR"), *texts, F.col("CLUSTER").try_cast("int").alias(f"{name}_CLUSTER"),
                         F.lit(True).alias(name))

    csv = side(staged_csv.where("STORE_NBR is not null"), "STORE_NBR", "csv").distinct()
    both = csv.join(side(dim_stores, "STORE_KEY", "json"), "STORE_NBR", "full")
    found = both.groupBy("STORE_NBR").agg(
        F.max("csv").alias("csv"), F.max("json").alias("json"),
        *[F.max(~F.col(f"csv_{c}").eqNullSafe(F.col(f"json_{c}"))).alias(c) for c in columns])
    differing = F.concat_ws(",", *[F.when(F.col(c), F.lit(c.lower())) for c in columns])
    status = F.when(F.col("json").isNull(), "csv_only").when(F.col("csv").isNull(), "json_only").when(differing != "", "different")
    return found.select("STORE_NBR", status.alias("STATUS"), F.when(status == "different", differing).alias("DIFFERENT")).where(
        "STATUS is not null")


def sales_mix(sales: DataFrame, dim_items: DataFrame) -> DataFrame:
    """Each store's share of units per item family: STORE_NBR, FAMILY, SHARE.

    Sales of items without a family are left out, and so are stores without units above 0.
    """
    families = dim_items.where("FAMILY is not null").select("ITEM_KEY", "FAMILY")
    units = sales.groupBy("STORE_NBR", "ITEM_KEY").agg(_units().alias("UNITS")).join(families, "ITEM_KEY").groupBy(
        "STORE_NBR", "FAMILY").agg(_units("UNITS").alias("UNITS"))
    total = F.sum("UNITS").over(Window.partitionBy("STORE_NBR"))
    return units.withColumn("_total", total).where("_total > 0").select(
        "STORE_NBR", "FAMILY", _ratio(F.col("UNITS"), F.col("_total")).alias("SHARE"))


def group_stores_by_sales_mix(sales: DataFrame, dim_items: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Stores regrouped by what they sell, beside the cluster that their feed names.

    K-means starts from the mean mix of each delivered cluster and only ever brings stores
    nearer to their group's mean, so the new groups are at least as close-knit as the
    clusters. Only those means, one for each cluster, pass through the driver.
    """
    spark = sales.sparkSession
    clusters = dim_stores.select(F.col("STORE_KEY").alias("STORE_NBR"), "CLUSTER")
    mix = stored(sales_mix(sales, dim_items), "sales-mix")
    place = F.row_number().over(Window.orderBy("FAMILY")) - 1  # one row for each family of the catalogue
    families = mix.select("FAMILY").distinct().withColumn("_at", place)
    size = families.count()
    shares = F.sort_array(F.collect_list(F.struct("_at", "SHARE")))
    stores = stored(mix.join(families, "FAMILY").groupBy("STORE_NBR").agg(shares.alias("_mix")).join(clusters, "STORE_NBR", "left"),
                    "store-mixes")
    if size == 0:
        return stores.select("STORE_NBR", "CLUSTER", F.lit(None).cast("int").alias("GROUP_NBR"))

    means = stores.select("CLUSTER", F.inline("_mix")).groupBy("CLUSTER", "_at").agg(F.sum("SHARE").alias("_sum")).join(
        stores.groupBy(F.col("CLUSTER").alias("_cluster")).count(), F.col("CLUSTER").eqNullSafe(F.col("_cluster"))).groupBy(
        "_cluster").agg(F.collect_list(F.struct("_at", F.col("_sum") / F.col("count"))).alias("_mean"))
    start = KMeansModel([Vectors.sparse(size, dict(map(tuple, row._mean))).toArray() for row in means.collect()])
    vectors = stores.rdd.map(lambda row: (row.STORE_NBR, row.CLUSTER, Vectors.sparse(size, [tuple(p) for p in row._mix]))).cache()
    model = KMeans.train(vectors.map(lambda row: row[2]), len(start.centers), maxIterations=1000, epsilon=1e-9, initialModel=start)
    centers = model.centers
    grouped = vectors.map(lambda row: (row[0], row[1], int(KMeansModel(centers).predict(row[2])) + 1))
    return spark.createDataFrame(grouped, "STORE_NBR int, CLUSTER int, GROUP_NBR int")
