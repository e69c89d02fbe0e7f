"""Fetch windows, open shares, pairwise rank tests and connected names on small invented rows."""

import datetime
import random

import pytest

from recallkit.operators.components import connected_components
from recallkit.operators.inference import pairwise_rank_tests
from recallkit.plans.current_records import cut_into_windows, open_share

DAY = datetime.date(2020, 1, 1)


def days_after(n):
    return DAY + datetime.timedelta(days=n)


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_windows_have_no_gap_and_are_as_long_as_the_limit_allows(spark, seed):
    rng = random.Random(seed)
    matches = {d: rng.choice([1, 3, 5, 9, 14]) for d in rng.sample(range(40), 5 + 10 * seed)}
    days = spark.createDataFrame([(days_after(d), n) for d, n in matches.items()], "day date, n bigint")
    period = spark.createDataFrame([(DAY, days_after(39))], "first_day date, last_day date")
    got = cut_into_windows(days, period, limit=10).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, len(got) + 1))
    assert got[0].window_start == DAY and got[-1].window_end == days_after(39)
    for r in got:
        inside = [n for d, n in matches.items() if r.window_start <= days_after(d) <= r.window_end]
        assert r.matches == sum(inside) and r.over_limit == (r.matches > 10)
        assert r.matches <= 10 or r.window_start == r.window_end
    for a, b in zip(got, got[1:]):
        assert b.window_start == a.window_end + datetime.timedelta(days=1)
        assert a.over_limit or a.matches + matches.get((b.window_start - DAY).days, 0) > 10


def test_windows_of_an_empty_period_and_of_none(spark):
    days = spark.createDataFrame([], "day date, n bigint")
    period = spark.createDataFrame([(DAY, days_after(3))], "first_day date, last_day date")
    assert [tuple(r) for r in cut_into_windows(days, period).collect()] == [(1, DAY, days_after(3), 0, False)]
    assert cut_into_windows(days, period.limit(0)).isEmpty()


def test_open_share_counts_open_rows_as_at_risk(spark):
    rows = [("a", 1, True), ("a", 2, False), ("a", 3, True), ("a", 3, True), ("a", 5, False), (None, 4, True)]
    df = spark.createDataFrame(rows, "g string, days bigint, ended boolean")
    got = {(r.g, r.days): (r.at_risk, r.ended, r.open_share) for r in open_share(df, "g").collect()}
    assert set(got) == {("a", 1), ("a", 3), (None, 4)}
    assert got["a", 1] == (5, 1, pytest.approx(0.8))
    assert got["a", 3] == (3, 2, pytest.approx(0.8 / 3))
    assert got[None, 4] == (1, 1, 0.0)


def test_pairwise_rank_tests(spark):
    values = {"A": [1, 2, 2], "B": [2, 3, 4], "C": [4, 4, 5]}
    rows = [("f", g, v) for g, some in values.items() for v in some] + [("same", "x", 7), ("same", "y", 7), ("one", "x", 1)]
    df = spark.createDataFrame([*rows, ("f", None, 1), ("f", "A", None)], "factor string, level string, days int")
    got = {(r.factor, r.level_a, r.level_b): r for r in pairwise_rank_tests(df, "days", "level", "factor").collect()}
    assert set(got) == {("f", "A", "B"), ("f", "A", "C"), ("f", "B", "C"), ("same", "x", "y")}
    r = got["f", "A", "C"]
    assert (r.z, r.p_value, r.p_adjusted) == (pytest.approx(-2.468854, abs=1e-6), pytest.approx(0.013555, abs=1e-6), pytest.approx(0.040664, abs=1e-6))
    assert r.differs and (r.n_a, r.n_b) == (3, 3)
    r = got["same", "x", "y"]
    assert (r.z, r.p_value, r.p_adjusted, r.differs) == (None, None, None, None)


def test_long_chain_of_names_is_one_component(spark):
    names = [f"n{k:02d}" for k in range(30)]
    order = random.Random(1).sample(names, 30)
    df = spark.createDataFrame([*zip(order, order[1:]), ("x", "y"), ("z", "z")], "a string, b string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {**{n: "n00" for n in names}, "x": "x", "y": "x"}
