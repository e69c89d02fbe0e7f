"""Intervals of quantiles against ranks found by adding up binomial chances."""

import random
from math import comb

import pytest

from recallkit.operators.intervals import quantile_intervals


def enclosing(values, chance, tail):
    """The two values by their ranks, or None where there are too few."""
    n, values = len(values), sorted(values)
    upto = [sum(comb(n, i) * chance**i * (1 - chance) ** (n - i) for i in range(k + 1)) for k in range(n + 1)]
    low = sum(p <= tail for p in upto)
    high = next((u for u in range(1, n + 1) if upto[u - 1] >= 1 - tail), None)
    return values[low - 1] if low else None, values[high - 1] if high else None


@pytest.mark.parametrize("percent", [50, 90])
@pytest.mark.parametrize("kind", ["int", "double"])
def test_intervals_match_binomial_ranks(spark, percent, kind):
    rng = random.Random(percent)
    groups = {"few": 5, "six": 6, "some": 40, None: 75}
    rows = [(g, rng.randrange(30) if kind == "int" else rng.random()) for g, n in groups.items() for _ in range(n)]
    df = spark.createDataFrame([*rows, ("few", None), ("none", None)], f"g string, v {kind}")
    found = {r.g: (r.n, r.lower, r.upper) for r in quantile_intervals(df, "v", ["g"], percent).collect()}
    assert found == {g: (n, *enclosing([v for h, v in rows if h == g], percent / 100, 0.025)) for g, n in groups.items()}


def test_no_rows_have_no_interval(spark):
    assert quantile_intervals(spark.createDataFrame([], "v int"), "v").count() == 0
