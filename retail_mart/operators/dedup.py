"""Keep one row per key: by priority, or the latest delivered version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_rank"


def row_number_by_priority(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                           rank_col: str = "RANK") -> DataFrame:
    """Number each key's rows 1, 2, ... in `order` (no explicit frame)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))


def top1_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key in `order`.

    Written as `row_number() == 1`, which Spark plans as a partial top-1 before
    the shuffle and a final one after it, so at most one row per key and task
    crosses the network. NULL keys form one group.
    """
    ranked = row_number_by_priority(df, keys, order, _RANK)
    return ranked.where(F.col(_RANK) == 1).drop(_RANK)


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows dealt by key over all of the session's shuffle partitions, for groups that are nearly as many as the rows.

    Grouping such rows where they are read collapses nothing, yet holds all that a task reads in
    memory: many times the size of a compressed file split. After this, a grouping by the keys takes
    no further shuffle and a task holds its partition only. Adaptive execution does not join these.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def latest_per_key(df: DataFrame, keys: Sequence[str], version: Sequence[str], few_copies: bool = False) -> DataFrame:
    """One row per key: the row with the greatest `version` columns.

    Rows that tie on the version are told apart by their remaining columns, so
    the choice is deterministic and independent of row order and partitioning.
    Implemented as one aggregation of `max(struct(version..., rest...))`: exact
    copies collapse in the map-side partial aggregate before the shuffle, and a
    key with many versions never has to sit in memory as a group.

    Set `few_copies` where most keys have one row: rows are then shuffled first (see `spread`).
    """
    if few_copies:
        df = spread(df, keys)
    rest = [c for c in df.columns if c not in keys and c not in version]
    packed = F.max(F.struct(*[F.col(c) for c in [*version, *rest]])).alias("_latest")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [*version, *rest]]).select(*df.columns)
