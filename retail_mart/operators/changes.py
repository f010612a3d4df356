"""Detect attribute changes between consecutive deliveries of the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def attribute_changes(df: DataFrame, key: str, file_col: str, time_col: str,
                      attributes: Sequence[tuple[str, str]]) -> DataFrame:
    """Per key, compare each file holding it with the previous file holding it.

    `attributes` pairs a column with the name reported for it. A column counts
    as changed unless both files hold exactly one value for it (NULLs equal to
    each other) and the values are equal; so when a file holds several different
    rows for a key, any differing pair reports a change.

    Returns key, `FILE_NAME`, `PREV_FILE_NAME` and `CHANGED` (changed names,
    comma separated in the order given), one row per key and later file with a
    change. Rows are first reduced to one per key and file by a map-side
    combinable aggregation; the window then holds one row per delivery of a key.
    """
    aggs = [F.max(time_col).alias("_time")]
    for col, _ in attributes:
        c = F.col(col)
        aggs += [
            F.count(c).alias(f"_{col}_n"),
            F.count(F.lit(1)).alias(f"_{col}_rows"),
            F.min(c).alias(f"_{col}_min"),
            F.max(c).alias(f"_{col}_max"),
        ]
    per_file = df.groupBy(key, file_col).agg(*aggs)
    for col, _ in attributes:
        n, rows, lo, hi = (F.col(f"_{col}_{s}") for s in ("n", "rows", "min", "max"))
        single = (n == 0) | ((n == rows) & (lo == hi))
        per_file = per_file.withColumn(f"_{col}_single", single).withColumn(f"_{col}_value", lo)

    w = Window.partitionBy(key).orderBy(F.col("_time"), F.col(file_col))
    prev = per_file
    prev = prev.withColumn("PREV_FILE_NAME", F.lag(file_col).over(w))
    for col, _ in attributes:
        prev = prev.withColumn(f"_{col}_psingle", F.lag(f"_{col}_single").over(w))
        prev = prev.withColumn(f"_{col}_pvalue", F.lag(f"_{col}_value").over(w))
    flags = []
    for col, name in attributes:
        same = (F.col(f"_{col}_single") & F.col(f"_{col}_psingle")
                & F.col(f"_{col}_value").eqNullSafe(F.col(f"_{col}_pvalue")))
        flags.append(F.when(~same, F.lit(name)))
    changed = prev.where(F.col("PREV_FILE_NAME").isNotNull()).withColumn("CHANGED", F.concat_ws(",", *flags))
    return changed.where(F.col("CHANGED") != "").select(
        key, F.col(file_col).alias("FILE_NAME"), "PREV_FILE_NAME", "CHANGED"
    )
