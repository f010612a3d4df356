"""Upsert without history: incoming rows replace current rows of the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def non_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key columns are all non-NULL."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def upsert(current: DataFrame | None, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Current rows whose key is not incoming, plus every incoming row.

    `incoming` must already hold one row per key. Both sides shuffle on the key
    once; a small incoming side is broadcast by adaptive execution.
    """
    incoming = non_null_keys(incoming, keys)
    if current is None:
        return incoming
    kept = current.join(incoming.select(*keys), list(keys), "left_anti")
    return kept.unionByName(incoming.select(*current.columns))
