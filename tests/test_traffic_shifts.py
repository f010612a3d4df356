"""Lasting traffic shifts against an exhaustive search, and on made-up counts."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest

from retail_mart.plans.traffic_shifts import period_starts, store_traffic_shifts


def test_cuts_equal_exhaustive_search():
    rnd = random.Random(4)
    for size in (0, 1, 5, 6, 9, 13):
        levels = np.array([rnd.gauss(i > size / 2, 0.3) for i in range(size)])

        def cost(starts: list[int]) -> float:
            parts = [levels[a:b] for a, b in zip(starts, [*starts[1:], size])]
            if len(parts) > 1 and min(map(len, parts)) < 3:
                return np.inf
            return sum(((p - p.mean()) ** 2).sum() + 0.2 for p in parts if len(p))

        best = min(cost([0, *cuts]) for n in range(size // 3 + 1) for cuts in combinations(range(1, size), n))
        assert cost(period_starts(levels, 3, 0.2)) == pytest.approx(best)


def test_shift_is_found_despite_weekdays_and_a_wrong_count(spark):
    """Made-up counts: store 1 rises by half after 14 weeks, with busy Sundays and one count keyed with too many digits."""
    first = dt.date(2024, 1, 1)
    counts = [(first + dt.timedelta(i), 1, (200 if i < 98 else 300) * (2 if i % 7 == 6 else 1) * (1000 if i == 40 else 1)) for i in range(238)]
    counts += [(first, 2, 5), (first, 3, None), (first, 4, 0)]

    def periods(factor: int) -> list[tuple]:
        rows = spark.createDataFrame([(d, s, n and n * factor) for d, s, n in counts], "DATE date, STORE_NBR int, TRANSACTIONS long")
        return [tuple(r) for r in store_traffic_shifts(rows).orderBy("STORE_NBR", "FROM_DATE").collect()]

    found = periods(1)
    assert [row[:4] for row in found] == [
        (1, first, first + dt.timedelta(97), 98), (1, first + dt.timedelta(98), first + dt.timedelta(237), 140), (2, first, first, 1)]
    assert found[0][4] is None and found[1][4] == pytest.approx(0.5, abs=0.03) and found[2][4] is None
    assert periods(2) == found
