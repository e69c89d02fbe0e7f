"""Factor effects against a direct least-squares fit, and column dependencies against plain counts."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from recallkit.operators import dependencies
from recallkit.operators.dependencies import column_dependencies
from recallkit.operators.effects import factor_effects
from recallkit.plans.events import event_table
from recallkit.sources.tables import stored


def direct(frame, value, factors):
    frame = frame.dropna(subset=[value, *factors])
    ranks = frame[value].rank().to_numpy()

    def fit(names):
        x = np.column_stack([np.ones(len(frame)), *[pd.get_dummies(frame[c]).to_numpy(float) for c in names]])
        solution, _, rank, _ = np.linalg.lstsq(x, ranks, rcond=None)
        return rank, ((ranks - x @ solution) ** 2).sum()

    rank, rest = fit(factors)
    for c in factors:
        fewer, more = fit([x for x in factors if x != c])
        freedom = rank - fewer
        yield c, len(frame), freedom, (more - rest) / freedom / (rest / (len(frame) - rank)) if freedom else None, (more - rest) / more if freedom else None


def test_effects_that_cannot_be_told(spark):
    rows = [(k % 5, "ab"[k % 2], "xy"[k % 2], "pqr"[k % 3]) for k in range(40)]  # the second factor repeats the first
    df = spark.createDataFrame(rows, "v int, a string, b string, c string")
    a, b, c = factor_effects(df, "v", ["a", "b", "c"]).collect()
    assert (a.df, a.f, a.p_value, a.partial_share, a.reject) == (b.df, b.f, b.p_value, b.partial_share, b.reject) == (0, None, None, None, None)
    assert c.df == 2 and c.f is not None
    for some in (df.withColumn("v", F.lit(7)), df.limit(1), df.limit(0), df.withColumn("v", F.ascii("c"))):
        assert [r.f for r in factor_effects(some, "v", ["a", "c"]).collect()] == [None, None]


def test_f_tail(spark):
    from recallkit.functions.stats import f_upper_tail

    got = spark.range(1).select(f_upper_tail(F.lit(4.0), F.lit(1), F.lit(10)), f_upper_tail(F.lit(3.0), F.lit(2), F.lit(20))).first()
    assert list(got) == [pytest.approx(0.0733880, abs=1e-6), pytest.approx((1 + 2 * 3 / 20) ** -10)]


def test_dependencies_of_a_small_table(spark):
    df = spark.createDataFrame([("a", "x", 1), ("a", "x", 2), ("a", "y", 3), ("b", None, 4)], "p string, q string, key int")
    got = {(r.determinant, r.dependent): tuple(r)[2:] for r in column_dependencies(df, ["p", "q", "key"]).collect()}
    assert got["p", "q"] == (2, 3, 0.75, False) and got["q", "p"] == (3, 4, 1.0, True)
    assert got["key", "p"] == (4, 4, 1.0, True) and got["q", "key"] == (3, 3, 0.75, False) and len(got) == 6
    assert {tuple(r)[2:] for r in column_dependencies(df.limit(0), ["p", "q"]).collect()} == {(0, 0, None, True)}


def test_dependencies_of_columns_with_rare_and_common_values(spark):
    rows = [(k, k // 3, k // 4 % 50, k * k % 97, "x" if k % 5 else None, k % 7, min(k, 30)) for k in range(300)]
    names = list("abcdefg")
    df = spark.createDataFrame(rows, "a int, b int, c int, d int, e string, f int, g int")
    got = {(r.determinant, r.dependent): tuple(r)[2:] for r in column_dependencies(df, names).collect()}
    assert set(got) == set(itertools.permutations(names, 2))
    for (a, p), (b, q) in itertools.permutations(zip(names, zip(*rows)), 2):
        seen = defaultdict(Counter)
        for v, w in zip(p, q):
            seen[v][w] += 1
        fitting = sum(max(c.values()) for c in seen.values())
        assert got[a, b] == (len(seen), fitting, pytest.approx(fitting / 300), fitting == 300)


def test_dependencies_shuffle_rows_for_columns_not_pairs(spark, monkeypatch):
    written = []
    monkeypatch.setattr(dependencies, "stored", lambda df: written.append(stored(df)) or written[-1])
    names = [f"c{k}" for k in range(8)]
    df = spark.range(2000).select(*[F.pmod(F.xxhash64("id", F.lit(k)), F.lit(500)).alias(c) for k, c in enumerate(names)])
    assert column_dependencies(df, names).count() == 56
    hashed, counts = written
    assert hashed.count() == 2000 and counts.count() < 2000 * 56 / 4  # not a row for each pair of values
