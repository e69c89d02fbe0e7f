"""Queries without exact expected-result SQL, checked on the feed tables against
brute-force computations in plain Python: approximate quantiles and distinct
counts meet their error bounds, and the location tests match direct formulas."""

import math
from collections import defaultdict

import pytest

from recallkit.plans import analysis
from recallkit.plans.events import event_table

LEVELS = [0, 1, 5, 10, 25, 50, 75, 90, 95, 99, 100]


def rank_ok(values, q, p):
    n = len(values)
    le = sum(1 for v in values if v <= q)
    lt = sum(1 for v in values if v < q)
    return le >= (p / 100 - 0.01) * n and lt <= (p / 100 + 0.01) * n and q in values


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_approx_quantiles_rank_error(spark, root):
    days = [r.days for r in event_table(spark, root).select("days").collect() if r.days is not None]
    got = {r.percent: r.value for r in analysis.approx_days_quantiles(spark, root).collect()}
    assert sorted(got) == LEVELS
    prev = -math.inf
    for p in LEVELS:
        assert rank_ok(days, got[p], p), p
        assert got[p] >= prev
        prev = got[p]


def test_approx_quartiles_by_region(spark, root):
    by = defaultdict(list)
    for r in event_table(spark, root).select("usda_region", "days").collect():
        if r.days is not None:
            by[r.usda_region].append(r.days)
    rows = analysis.approx_days_quartiles_by_region(spark, root).collect()
    assert {r.usda_region for r in rows} == set(by)
    for r in rows:
        vals = by[r.usda_region]
        assert r.n == len(vals)
        assert r.q25 <= r.q50 <= r.q75
        for p, q in ((25, r.q25), (50, r.q50), (75, r.q75)):
            assert rank_ok(vals, q, p)


def test_approx_distinct_firms(spark, root):
    firms = defaultdict(set)
    events = defaultdict(int)
    for r in event_table(spark, root).select("usda_region", "recalling_firm").collect():
        events[r.usda_region] += 1
        if r.recalling_firm is not None:
            firms[r.usda_region].add(r.recalling_firm)
    for r in analysis.approx_distinct_firms_by_region(spark, root).collect():
        exact = len(firms[r.usda_region])
        assert abs(r.firms - exact) <= 0.05 * exact
        assert r.events == events[r.usda_region]


def test_location_tests_on_feed(spark, root):
    d = [float(r.days) for r in event_table(spark, root).select("days").collect() if r.days is not None]
    got = {r.test: (r.statistic, r.p_value) for r in analysis.days_location_tests(spark, root).collect()}
    n = len(d)
    mean = sum(d) / n
    sd = math.sqrt(sum((x - mean) ** 2 for x in d) / (n - 1))
    assert got["t"][0] == pytest.approx(mean / (sd / math.sqrt(n)))
    nz = [x for x in d if x != 0]
    pos = sum(1 for x in nz if x > 0)
    assert got["sign"][0] == pytest.approx((pos - (len(nz) - pos)) / 2)
    absd = sorted(abs(x) for x in nz)
    first = {}
    count = defaultdict(int)
    for i, a in enumerate(absd):
        first.setdefault(a, i)
        count[a] += 1
    rank = {a: first[a] + 1 + (count[a] - 1) / 2 for a in count}
    s = sum(rank[abs(x)] for x in nz if x > 0) - len(nz) * (len(nz) + 1) / 4
    assert got["signed_rank"][0] == pytest.approx(s)
    for _, p in got.values():
        assert p is None or 0.0 <= p <= 1.0
