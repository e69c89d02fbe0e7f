"""Positions, running totals and the statistics of columns with any number of distinct values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from recallkit.functions import parse_date
from recallkit.operators.distribution import basic_measures, midranks_of_values, quantile_table, value_counts
from recallkit.operators.inference import kruskal_wallis, location_tests, midranks
from recallkit.operators.order import with_position, with_running_total
from recallkit.operators.select import tag_windows_of_date


@pytest.fixture(scope="module")
def doubles(spark):
    """200,000 doubles, nearly all distinct, in three groups; one group and some values are null."""
    df = spark.range(200_000).select(
        "id",
        F.when(F.col("id") % 3 > 0, (F.col("id") % 3).cast("string")).alias("g"),
        F.when(F.col("id") % 50 > 0, F.when(F.col("id") % 10 == 1, F.lit(0.25)).otherwise(F.rand(3) - 0.3)).alias("v"),
    )
    return df.repartition(6, "id").cache()


def test_positions_follow_the_order(spark, doubles):
    rows = with_position(doubles, F.col("v").desc(), F.col("id").asc()).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    key = [(r.v is None, -(r.v or 0), r.id) for r in rows]
    assert key == sorted(key)
    assert with_position(doubles.limit(0), F.col("id")).isEmpty()


def test_running_totals_of_large_groups(spark, doubles):
    rows = with_running_total(doubles.select("id", "g"), "id", "id", ["g"]).toPandas()
    for _, part in rows.groupby("g", dropna=False):
        part = part.sort_values("id")
        assert (part["running"] == part["id"].cumsum()).all()
    assert len(rows) == 200_000


def test_quantiles_and_ranks_equal_a_direct_sort(spark, doubles):
    pdf = doubles.toPandas()
    values = np.sort(pdf["v"].dropna().to_numpy())
    got = {r.percent: r.v for r in quantile_table(doubles, "v", [0, 10, 50, 75, 100]).collect()}
    assert got == {p: np.quantile(values, p / 100, method="averaged_inverted_cdf") for p in got}
    by_group = {(r.g, r.percent): r.v for r in quantile_table(doubles, "v", [50], ["g"]).collect()}
    assert by_group == {(None if g != g else g, 50): np.quantile(part["v"].dropna(), 0.5, method="averaged_inverted_cdf") for g, part in pdf.groupby("g", dropna=False)}
    ranks = pdf["v"].rank()
    got = midranks(doubles, "v", ["id"]).toPandas().set_index("id")["midrank"]
    assert len(got) == len(values) and (got.sort_index().to_numpy() == ranks.set_axis(pdf["id"]).dropna().sort_index().to_numpy()).all()
    measures = basic_measures(doubles, "v").first()
    assert (measures.n, measures.nmiss) == (len(values), len(pdf) - len(values))
    assert (measures["mean"], measures["std"]) == (pytest.approx(values.mean()), pytest.approx(values.std(ddof=1)))


def test_ranks_are_summed_up_in_ranges(spark, doubles):
    plan = midranks_of_values(value_counts(doubles, "v"), "v")._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_range" in line for line in windows)


def test_rank_tests_on_doubles_equal_those_on_whole_numbers(spark):
    rows = spark.range(3000).select((F.col("id") % 4).cast("string").alias("g"), (F.pmod(F.xxhash64("id"), F.lit(500)) - 200 + F.col("id") % 4 * 9).alias("whole"))
    both = rows.withColumn("double", F.col("whole").cast("double"))
    for test in (lambda c: kruskal_wallis(both, c, "g"), lambda c: location_tests(both, c).orderBy("test"), lambda c: location_tests(both.limit(9), c).orderBy("test")):
        for a, b in zip(test("whole").collect(), test("double").collect(), strict=True):
            assert [x if isinstance(x, str) else pytest.approx(x, rel=1e-9) for x in a] == list(b)


def test_dates_are_tagged_with_every_window_that_holds_them(spark):
    windows = [("a", "2020-01-15", "2020-03-01", True), ("b", "2020-03-01", "2020-03-01", True), ("c", "2020-01-01", "2021-12-31", False)]
    windows += [("d", "2020-02-28", "2021-06-30", True), ("e", "2020-05-02", "2020-05-01", True), ("f", None, "2020-05-01", True)]
    table = spark.createDataFrame(windows, "batch string, lo string, hi string, active boolean")
    table = table.select("batch", F.col("lo").cast("date").alias("window_start"), F.col("hi").cast("date").alias("window_end"), "active")
    days = [f"2020{m:02d}{d:02d}" for m in range(1, 8) for d in range(1, 32)] + ["20210630", "20210701", "x", None]
    df = spark.createDataFrame([(k, d, "own") for k, d in enumerate(days)], "id int, day string, batch string")
    got = sorted((r.id, r.ds, r.batch) for r in tag_windows_of_date(df, table, "day").collect())
    dated = {r.id: r.day for r in df.select("id", parse_date("day").alias("day")).collect() if r.day}
    want = [(k, w, "own") for k, d in dated.items() for w, lo, hi, active in windows if active and lo and lo <= str(d) <= hi]
    assert got == sorted(want) and len(want) > len(set(k for k, *_ in want)) > 100
