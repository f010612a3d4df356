"""Repeatable Bernoulli sampling keyed on row identity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TWO_TO_63 = float(2**63)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, identity: Sequence[str]) -> DataFrame:
    """Keep each row independently with probability `fraction`.

    The draw is a 64-bit hash of the seed and the row's identity columns mapped
    to [0, 1), so it does not depend on partitioning or row order: the same seed
    gives the same sample on any cluster, a different seed another sample, and a
    stratum (a store, say) is sampled at the same rate as every other.
    """
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in identity])
    u = (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double")) / F.lit(_TWO_TO_63)
    return df.where(u < F.lit(float(fraction)))
