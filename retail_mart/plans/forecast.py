"""Forecasts of daily store transactions and of unit sales per store, item and day.

Both models are aggregations and joins over the whole history, in which a day's
weight halves with its age, so old days fade but never drop out:

* Transactions: a store's level (weighted median count) times its weekday factor
  and, on a national holiday, the holiday factor. Medians keep mis-keyed counts
  ('1.204,00' read as 120400) from dragging the forecast.
* Unit sales: a store-item pair's mean daily units over all calendar days, so a
  day without a sale counts as zero, shrunk toward the item's mean in the stores
  that sell it (or its family's or the store's mean for a new item), times the
  family's holiday factor on national holidays.

`holdout_*` functions train the same way on data before a cutoff and score the
following days against the simple baselines, for monitoring and tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_mart import config
from retail_mart import functions as rf
from retail_mart.session import stored

#: Ages in days at which a day counts half as much, for a store's level, its weekday and holiday factors, and unit sales.
LEVEL_HALF_LIFE = 21
FACTOR_HALF_LIFE = 91
SALES_HALF_LIFE = 180
ACTIVE_DAYS = 28
#: Days of the item's mean that a pair's own history is mixed with.
SHRINK_DAYS = 30.0


def _days_before(date: str, days: int) -> str:
    return (dt.date.fromisoformat(date) - dt.timedelta(days=days)).isoformat()


def _labelled_transactions(fact_transactions: DataFrame, cutoff: str) -> DataFrame:
    return fact_transactions.where(
        F.col("TRANSACTIONS").isNotNull() & (F.col("DATE") < F.lit(cutoff).cast("date"))
    ).select("STORE_NBR", "DATE", F.col("TRANSACTIONS").cast("double").alias("T"))


def _weight(cutoff: str, half_life: int):
    """A day's weight by its age at `cutoff`."""
    return F.pow(F.lit(0.5), F.datediff(F.lit(cutoff).cast("date"), F.col("DATE")) / half_life)


def _weighted_median(value: str, cutoff: str, half_life: int):
    """Median in which recent days count more; every day counts at least a little."""
    return F.percentile(value, 0.5, F.ceil(1000 * _weight(cutoff, half_life)))


def national_holidays(staged_holidays: DataFrame) -> DataFrame:
    """Dates with a national holiday, flagged HOLIDAY."""
    return (staged_holidays.where((F.col("LOCALE") == "National") & F.col("DATE").isNotNull())
            .select("DATE").distinct().withColumn("HOLIDAY", F.lit(True)))


def transaction_model(fact_transactions: DataFrame, staged_holidays: DataFrame, cutoff: str) -> dict[str, DataFrame]:
    """LEVEL per store, FACTOR per store and ISO weekday, and HOLIDAY_FACTOR, from all labels before `cutoff`."""
    labels = _labelled_transactions(fact_transactions, cutoff)
    level = labels.groupBy("STORE_NBR").agg(
        _weighted_median("T", cutoff, LEVEL_HALF_LIFE).alias("LEVEL"), _weighted_median("T", cutoff, FACTOR_HALF_LIFE).alias("_m"))
    ratios = labels.join(level.where("_m > 0"), "STORE_NBR").withColumn("ISO_WEEKDAY", rf.iso_weekday("DATE")).withColumn("_r", F.col("T") / F.col("_m"))
    factor = ratios.groupBy("STORE_NBR", "ISO_WEEKDAY").agg(_weighted_median("_r", cutoff, FACTOR_HALF_LIFE).alias("FACTOR"))
    on_holidays = (ratios.join(national_holidays(staged_holidays), "DATE").join(factor.where("FACTOR > 0"), ["STORE_NBR", "ISO_WEEKDAY"])
                   .agg(F.median(F.col("_r") / F.col("FACTOR")).alias("HOLIDAY_FACTOR")))
    holidays = national_holidays(staged_holidays).select("DATE", F.lit(on_holidays.first()[0] or 1.0).alias("HOLIDAY_FACTOR"))
    return {"level": level.drop("_m"), "factor": factor, "holidays": holidays}


def predict_transactions(model: dict[str, DataFrame], targets: DataFrame) -> DataFrame:
    """Adds PREDICTED_TRANSACTIONS to (STORE_NBR, DATE) targets."""
    scored = (targets.withColumn("ISO_WEEKDAY", rf.iso_weekday("DATE")).join(model["level"], "STORE_NBR", "left")
              .join(model["factor"], ["STORE_NBR", "ISO_WEEKDAY"], "left").join(model["holidays"], "DATE", "left"))
    one = F.lit(1.0)
    pred = F.coalesce("FACTOR", one) * F.coalesce("HOLIDAY_FACTOR", one) * F.coalesce("LEVEL", F.lit(0.0))
    return scored.withColumn("PREDICTED_TRANSACTIONS", F.greatest(pred, F.lit(0.0))).drop(
        "ISO_WEEKDAY", "LEVEL", "FACTOR", "HOLIDAY_FACTOR"
    )


def forecast_store_transactions(fact_transactions: DataFrame, staged_holidays: DataFrame, start: str = config.HORIZON_START,
                                end: str = config.HORIZON_END) -> DataFrame:
    """Daily transaction forecasts for [start, end] for every store active in the 28 days before."""
    labels = _labelled_transactions(fact_transactions, start)
    active = labels.where(F.col("DATE") >= F.lit(_days_before(start, ACTIVE_DAYS)).cast("date")).select(
        "STORE_NBR"
    ).distinct()
    days = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))
    targets = active.select("STORE_NBR", F.explode(days).alias("DATE"))
    out = predict_transactions(transaction_model(fact_transactions, staged_holidays, start), targets)
    return out.select("STORE_NBR", "DATE", "PREDICTED_TRANSACTIONS")


def holdout_transactions(fact_transactions: DataFrame, staged_holidays: DataFrame, cutoff: str, end: str) -> DataFrame:
    """MAPE of the model and of the same-weekday four-week mean on labels in [cutoff, end]."""
    actual = fact_transactions.where(
        (F.col("TRANSACTIONS") > 0) & F.col("DATE").between(F.lit(cutoff).cast("date"), F.lit(end).cast("date"))
    ).select("STORE_NBR", "DATE", F.col("TRANSACTIONS").cast("double").alias("ACTUAL"))
    model = predict_transactions(transaction_model(fact_transactions, staged_holidays, cutoff), actual)
    labels = _labelled_transactions(fact_transactions, cutoff).where(
        F.col("DATE") >= F.lit(_days_before(cutoff, 28)).cast("date")
    )
    base = labels.groupBy("STORE_NBR", rf.iso_weekday("DATE").alias("ISO_WEEKDAY")).agg(F.avg("T").alias("BASE"))
    scored = model.withColumn("ISO_WEEKDAY", rf.iso_weekday("DATE")).join(base, ["STORE_NBR", "ISO_WEEKDAY"], "left")
    ape = F.abs(F.col("PREDICTED_TRANSACTIONS") - F.col("ACTUAL")) / F.col("ACTUAL")
    base_ape = F.abs(F.coalesce(F.col("BASE"), F.lit(0.0)) - F.col("ACTUAL")) / F.col("ACTUAL")
    return scored.agg(F.avg(ape).alias("MODEL_MAPE"), F.avg(base_ape).alias("BASELINE_MAPE"),
                      F.count(F.lit(1)).alias("ROWS"))


def unit_sales_model(sales: DataFrame, dim_items: DataFrame, staged_holidays: DataFrame, cutoff: str) -> dict[str, DataFrame]:
    """Mean daily units per pair, item, family and store, and each family's holiday factor, before `cutoff`.

    The sales history is read once and summed to one row per pair and kind of day; that
    table is stored, and everything else comes from it. Means divide by the weight of all
    calendar days since the first sale, so days without a row count as zero.
    """
    holidays = national_holidays(staged_holidays)
    weighted = F.greatest(F.col("UNIT_SALES").cast("double"), F.lit(0.0)) * _weight(cutoff, SALES_HALF_LIFE)
    history = sales.where((F.col("DATE") < F.lit(cutoff).cast("date")) & F.col("UNIT_SALES").isNotNull())
    pairs = stored(history.join(holidays, "DATE", "left").groupBy("STORE_NBR", "ITEM_KEY").agg(
        F.sum(weighted).alias("_u"), F.sum(F.when(F.col("HOLIDAY"), weighted)).alias("_h"), F.min("DATE").alias("_first")), "pair-units")
    days = (pairs.agg(F.min("_first").alias("_first")).where("_first is not null")
            .select(F.explode(F.sequence("_first", F.date_sub(F.lit(cutoff).cast("date"), 1))).alias("DATE"))
            .join(holidays, "DATE", "left"))
    weight = _weight(cutoff, SALES_HALF_LIFE)
    total, on_holidays = days.agg(F.sum(weight), F.sum(F.when(F.col("HOLIDAY"), weight))).first()
    total, on_holidays = total or 1.0, on_holidays or 0.0
    pairs = pairs.join(dim_items.select("ITEM_KEY", "FAMILY"), "ITEM_KEY", "left")
    mean = F.avg("_u") / total
    family = pairs.groupBy("FAMILY").agg(mean.alias("_fm"), F.sum("_u").alias("_all"), F.sum("_h").alias("_held"))
    # A month of ordinary days steadies the factor of a family that holidays rarely touch.
    steady = 30.0 * F.col("_all") / total
    factor = (F.coalesce("_held", F.lit(0.0)) + steady) / (on_holidays + 30.0) / (F.col("_all") / total)
    return {
        "pair": pairs.select("STORE_NBR", "ITEM_KEY", F.col("_u").alias("_pu")),
        "item": pairs.groupBy("ITEM_KEY").agg(mean.alias("_im")),
        "family": dim_items.select("ITEM_KEY", "FAMILY").join(
            family.select("FAMILY", "_fm", F.when(F.col("_all") > 0, factor).alias("_hf")), "FAMILY").drop("FAMILY"),
        "store": pairs.groupBy("STORE_NBR").agg(mean.alias("_sm"), F.lit(total).alias("_days")),
        "holidays": holidays,
    }


def predict_units(model: dict[str, DataFrame], targets: DataFrame) -> DataFrame:
    """Adds PREDICTED_UNITS to targets holding STORE_NBR, ITEM_KEY and DATE."""
    scored = (
        targets.join(model["pair"], ["STORE_NBR", "ITEM_KEY"], "left")
        .join(model["item"], "ITEM_KEY", "left")
        .join(model["family"], "ITEM_KEY", "left")
        .join(model["store"], "STORE_NBR", "left")
        .join(model["holidays"], "DATE", "left")
    )
    # An unknown item in an unknown store has no history at all: predict 0 units.
    prior = F.coalesce("_im", "_fm", "_sm", F.lit(0.0))
    mean = (F.coalesce("_pu", F.lit(0.0)) + SHRINK_DAYS * prior) / (F.coalesce("_days", F.lit(0.0)) + SHRINK_DAYS)
    factor = F.when(F.col("HOLIDAY"), F.coalesce("_hf", F.lit(1.0))).otherwise(1.0)
    return scored.withColumn("PREDICTED_UNITS", mean * factor).drop("_pu", "_im", "_fm", "_hf", "_sm", "_days", "HOLIDAY")


def forecast_unit_sales(sales: DataFrame, targets: DataFrame, dim_items: DataFrame, staged_holidays: DataFrame,
                        cutoff: str = config.HORIZON_START) -> DataFrame:
    """Predicted units for every target row (ID, DATE, STORE_NBR, ITEM_KEY) from sales before `cutoff`."""
    return predict_units(unit_sales_model(sales, dim_items, staged_holidays, cutoff), targets).select("ID", "PREDICTED_UNITS")


def _holdout_unit_errors(sales: DataFrame, dim_items: DataFrame, staged_holidays: DataFrame, cutoff: str, end: str) -> DataFrame:
    """Per sale day in [cutoff, end]: store, item, model and baseline log errors."""
    daily = stored(sales.where(F.col("DATE") <= F.lit(end).cast("date")).groupBy("STORE_NBR", "ITEM_KEY", "DATE")
                   .agg(F.sum("UNIT_SALES").alias("UNIT_SALES")), "daily-units")
    actual = daily.where(F.col("DATE") >= F.lit(cutoff).cast("date")).select(
        "STORE_NBR", "ITEM_KEY", "DATE", F.log1p(F.greatest(F.col("UNIT_SALES").cast("double"), F.lit(0.0))).alias("Y")
    )
    scored = predict_units(unit_sales_model(daily, dim_items, staged_holidays, cutoff), actual)
    recent = daily.where(
        (F.col("DATE") < F.lit(cutoff).cast("date")) & (F.col("DATE") >= F.lit(_days_before(cutoff, 28)).cast("date"))
    )
    base = recent.groupBy("STORE_NBR", "ITEM_KEY").agg((F.sum("UNIT_SALES").cast("double") / 28.0).alias("_b"))
    scored = scored.join(base, ["STORE_NBR", "ITEM_KEY"], "left")
    return scored.select(
        "STORE_NBR", "ITEM_KEY",
        (F.log1p(F.col("PREDICTED_UNITS")) - F.col("Y")).alias("ERR"),
        (F.log1p(F.greatest(F.coalesce(F.col("_b"), F.lit(0.0)), F.lit(0.0))) - F.col("Y")).alias("BASE_ERR"),
    )


def _rmsle(errors: DataFrame, *keys: str) -> DataFrame:
    return errors.groupBy(*keys).agg(
        F.sqrt(F.avg(F.col("ERR") * F.col("ERR"))).alias("MODEL_RMSLE"),
        F.sqrt(F.avg(F.col("BASE_ERR") * F.col("BASE_ERR"))).alias("BASELINE_RMSLE"),
        F.count(F.lit(1)).alias("ROWS"),
    )


def holdout_unit_sales(sales: DataFrame, dim_items: DataFrame, staged_holidays: DataFrame, cutoff: str, end: str) -> DataFrame:
    """RMSE of log1p units for the model and the 28-day pair mean on sale days in [cutoff, end]."""
    return _rmsle(_holdout_unit_errors(sales, dim_items, staged_holidays, cutoff, end))


def holdout_unit_sales_by_family(sales: DataFrame, dim_items: DataFrame, staged_holidays: DataFrame, cutoff: str, end: str) -> DataFrame:
    """The held-out errors of `holdout_unit_sales` per item family (unknown items: NULL family)."""
    errors = _holdout_unit_errors(sales, dim_items, staged_holidays, cutoff, end)
    return _rmsle(errors.join(dim_items.select("ITEM_KEY", "FAMILY"), "ITEM_KEY", "left"), "FAMILY")
