"""Quantiles, box statistics, midranks and rank tests on small built samples,
each checked against a brute-force computation in plain Python."""

import itertools
import math
import random

import pytest

from recallkit.operators.distribution import basic_measures, box_stats, quantile_table, midranks_of_values, value_counts
from recallkit.operators.inference import kruskal_wallis, kruskal_wallis_many, location_tests, midranks


def _type2(xs, p):
    xs = sorted(xs)
    n = len(xs)
    if p == 0:
        return float(xs[0])
    if p == 100:
        return float(xs[-1])
    j, rem = divmod(n * p, 100)
    if rem:
        return float(xs[j])
    return (xs[j - 1] + xs[j]) / 2.0


def _df(spark, values, groups=None):
    rows = [(i, (groups[i] if groups else "g"), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "id bigint, grp string, x bigint")


def test_quantiles_and_box_case(spark):
    df = _df(spark, [1, 2, 3, 4, 5, 6, 7, 100])
    q = {r.percent: r.x for r in quantile_table(df, "x", [0, 25, 50, 75, 100]).collect()}
    assert q == {0: 1.0, 25: 2.5, 50: 4.5, 75: 6.5, 100: 100.0}
    b = box_stats(df, "x", ["grp"]).collect()[0]
    assert (b.q1, b.median, b.q3, b.mean) == (2.5, 4.5, 6.5, 16.0)
    assert (b.lower_fence, b.upper_fence) == (-3.5, 12.5)
    assert (b.lower_whisker, b.upper_whisker, b.outliers) == (1, 7, 1)
    m = basic_measures(df, "x").collect()[0]
    assert m.mode is None and m.median == 4.5 and m.iqr == 4.0 and m.range == 99


def test_tied_mode(spark):
    m = basic_measures(_df(spark, [3, 3, 1, 1, 2]), "x").collect()[0]
    assert m.mode == 1


def test_quantiles_match_brute_force(spark):
    rng = random.Random(7)
    values = [rng.randint(-5, 40) for _ in range(137)]
    df = _df(spark, values + [None] * 3)
    levels = [0, 1, 5, 10, 25, 50, 75, 90, 95, 99, 100]
    q = {r.percent: r.x for r in quantile_table(df, "x", levels).collect()}
    for p in levels:
        assert q[p] == pytest.approx(_type2(values, p))


def test_midranks_brute_force(spark):
    values = [5, 1, 5, 3, 3, 3, 9, None]
    df = _df(spark, values)
    got = {r.id: r.midrank for r in midranks(df, "x", ["id"]).collect()}
    present = [v for v in values if v is not None]
    for i, v in enumerate(values):
        if v is None:
            assert i not in got
            continue
        smaller = sum(1 for w in present if w < v)
        ties = sum(1 for w in present if w == v)
        assert got[i] == 1 + smaller + (ties - 1) / 2
    n = len(present)
    assert sum(got.values()) == n * (n + 1) / 2


def test_kruskal_wallis_cases(spark):
    no_ties = _df(spark, [1, 2, 3, 4, 5, 6, 7, 8, 9], list("aaabbbccc"))
    r = kruskal_wallis(no_ties, "x", "grp").collect()[0]
    assert r.h == pytest.approx(7.2) and r.df == 2 and r.p_value == pytest.approx(0.027324, abs=1e-6)
    ties = _df(spark, [1, 2, 2, 2, 3, 4, 4, 4, 5], list("aaabbbccc"))
    r = kruskal_wallis(ties, "x", "grp").collect()[0]
    assert r.h == pytest.approx(6.095238, abs=1e-6) and r.p_value == pytest.approx(0.047472, abs=1e-6)


def test_kruskal_wallis_degenerate(spark):
    one = kruskal_wallis(_df(spark, [1, 2, 3], list("aaa")), "x", "grp").collect()[0]
    assert one.h is None and one.p_value is None
    same = kruskal_wallis(_df(spark, [4, 4, 4, 4], list("aabb")), "x", "grp").collect()[0]
    assert same.h is None and same.p_value is None


def test_kruskal_unchanged_by_increasing_transform(spark):
    rng = random.Random(3)
    vals = [rng.randint(0, 20) for _ in range(60)]
    grps = [rng.choice("abcd") for _ in range(60)]
    a = kruskal_wallis(_df(spark, vals, grps), "x", "grp").collect()[0]
    b = kruskal_wallis(_df(spark, [v * v * 3 + 7 for v in vals], grps), "x", "grp").collect()[0]
    assert a.h == pytest.approx(b.h)


def test_location_tests_case(spark):
    df = _df(spark, [-2, 0, 1, 2, 3, 5])
    got = {r.test: (r.statistic, r.p_value) for r in location_tests(df, "x").collect()}
    assert got["t"][0] == pytest.approx(1.512658, abs=1e-6)
    assert got["t"][1] == pytest.approx(0.190776, abs=1e-6)
    assert got["sign"] == (pytest.approx(1.5), pytest.approx(0.375))
    assert got["signed_rank"] == (pytest.approx(5.0), pytest.approx(0.25))


def _signed_rank_exact(ds):
    ds = [d for d in ds if d != 0]
    absd = [abs(d) for d in ds]
    ranks = []
    for a in absd:
        smaller = sum(1 for b in absd if b < a)
        ties = sum(1 for b in absd if b == a)
        ranks.append(1 + smaller + (ties - 1) / 2)
    n = len(ds)
    s = sum(r for r, d in zip(ranks, ds) if d > 0) - n * (n + 1) / 4
    hits = 0
    for signs in itertools.product([0, 1], repeat=n):
        s2 = sum(r for r, z in zip(ranks, signs) if z) - n * (n + 1) / 4
        if abs(s2) >= abs(s) - 1e-9:
            hits += 1
    return s, hits / 2**n


def test_signed_rank_exact_brute_force(spark):
    rng = random.Random(11)
    ds = [rng.randint(-6, 9) for _ in range(14)]
    got = {r.test: (r.statistic, r.p_value) for r in location_tests(_df(spark, ds), "x").collect()}
    s, p = _signed_rank_exact(ds)
    assert got["signed_rank"][0] == pytest.approx(s)
    assert got["signed_rank"][1] == pytest.approx(p)


def test_signed_rank_large_sample_uses_t(spark):
    rng = random.Random(5)
    ds = [rng.randint(-20, 30) for _ in range(200)]
    got = {r.test: (r.statistic, r.p_value) for r in location_tests(_df(spark, ds), "x").collect()}
    assert got["signed_rank"][1] is not None and 0 <= got["signed_rank"][1] <= 1
    mean = sum(ds) / len(ds)
    sd = math.sqrt(sum((d - mean) ** 2 for d in ds) / (len(ds) - 1))
    assert got["t"][0] == pytest.approx(mean / (sd / math.sqrt(len(ds))))


def test_value_count_midranks_sum(spark):
    df = _df(spark, [4, 4, 1, 7, 7, 7])
    r = midranks_of_values(value_counts(df, "x"), "x").collect()
    assert sum(row.t * row.midrank for row in r) == 6 * 7 / 2


def test_kruskal_many_keeps_a_factor_without_values(spark):
    df = spark.createDataFrame(
        [(1, "a", None), (2, "a", None), (5, "b", None), (6, "b", None)], "x bigint, f1 string, f2 string"
    )
    rows = {r.factor: r for r in kruskal_wallis_many(df, "x", ["f1", "f2"]).collect()}
    assert rows["f1"].groups == 2 and rows["f1"].h is not None
    assert rows["f2"].n == 0 and rows["f2"].groups == 0 and rows["f2"].h is None and rows["f2"].p_value is None


def test_basic_measures_of_nothing(spark):
    m = basic_measures(_df(spark, [None, None]), "x").collect()[0]
    assert (m.n, m.nmiss, m.mean, m.median, m.mode, m.std) == (0, 2, None, None, None, None)
