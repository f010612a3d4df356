"""Lasting shifts in store traffic: when a store's customer counts rose or fell for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Fewest counts in a period, so that a busy week is no shift.
MIN_COUNTS = 28
#: What a further period must save in squared differences.
PERIOD_COST = 0.5
#: Levels are logarithms; beyond this a count is taken as mis-keyed and says no more.
LEVEL_LIMIT = 1.0


def period_starts(levels: np.ndarray, min_counts: int = MIN_COUNTS, period_cost: float = PERIOD_COST) -> list[int]:
    """Where to cut a series so that squared differences from period means plus `period_cost` each are smallest."""
    size = len(levels)
    if size < 2 * min_counts:
        return [0]
    sums, squares = np.r_[0, np.cumsum(levels)], np.r_[0, np.cumsum(levels * levels)]
    best, cut = np.full(size + 1, np.inf), np.zeros(size + 1, int)
    best[0] = 0
    for end in range(min_counts, size + 1):
        start = np.arange(end - min_counts + 1)
        total = best[start] + squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start) + period_cost
        cut[end] = np.argmin(total)
        best[end] = total[cut[end]]
    starts, end = [], size
    while end:
        end = int(cut[end])
        starts.append(end)
    return starts[::-1]


def _numbered(rows: pd.DataFrame) -> pd.DataFrame:
    """One store's levels with the number of the period that each lies in."""
    rows = rows.sort_values("DATE", ignore_index=True)
    starts = period_starts(rows["LEVEL"].to_numpy())
    rows["PERIOD"] = np.searchsorted(starts, np.arange(len(rows)), side="right")
    return rows


def store_traffic_shifts(transactions: DataFrame) -> DataFrame:
    """Periods of steady traffic for each store, and the change from the one before.

    `transactions` is the transactions fact. A count's level is the logarithm of its ratio to the
    store's median on that weekday, so weekdays don't matter. Rows out: STORE_NBR, FROM_DATE,
    TO_DATE, DAYS (counts), CHANGE (0.1 is a rise by 10%; null for the first period). Counts that
    are null or not positive are left out. One task cuts a store's series, which the calendar bounds.
    """
    counts = transactions.where("TRANSACTIONS > 0").select("STORE_NBR", "DATE", "TRANSACTIONS", F.weekday("DATE").alias("WEEKDAY"))
    usual = counts.groupBy("STORE_NBR", "WEEKDAY").agg(F.median("TRANSACTIONS").alias("USUAL"))
    level = F.greatest(F.least(F.log(F.col("TRANSACTIONS") / F.col("USUAL")), F.lit(LEVEL_LIMIT)), F.lit(-LEVEL_LIMIT))
    levels = counts.join(usual, ["STORE_NBR", "WEEKDAY"]).select("STORE_NBR", "DATE", level.alias("LEVEL"))
    periods = (levels.groupBy("STORE_NBR").applyInPandas(_numbered, "STORE_NBR int, DATE date, LEVEL double, PERIOD long")
               .groupBy("STORE_NBR", "PERIOD").agg(F.min("DATE").alias("FROM_DATE"), F.max("DATE").alias("TO_DATE"),
                                                   F.count("*").alias("DAYS"), F.avg("LEVEL").alias("LEVEL")))
    before = F.lag("LEVEL").over(Window.partitionBy("STORE_NBR").orderBy("PERIOD"))
    return periods.select("STORE_NBR", "FROM_DATE", "TO_DATE", "DAYS", F.expm1(F.col("LEVEL") - before).alias("CHANGE"))
