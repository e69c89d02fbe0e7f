"""What each factor adds to a model of ranks that has all the others.

The model is fitted from counts: rows are reduced to one for each combination of levels,
and these to the number of rows of every pair of levels. Only that table, whose size is the
square of the number of levels, reaches the driver, where the small equations are solved.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallkit.functions.stats import f_upper_tail
from recallkit.operators.inference import midranks
from recallkit.sources.tables import stored


def _fit(products: np.ndarray, target: np.ndarray, square: float) -> tuple[int, float]:
    """(independent parameters, residual sum of squares) of a least-squares fit given by its normal equations."""
    if not len(target):
        return 0, square
    scale = np.sqrt(np.maximum(np.diag(products), 1))
    values, vectors = np.linalg.eigh(products / np.outer(scale, scale))
    used = values > 1e-9 * len(target)
    along = vectors[:, used].T @ (target / scale)
    rest = square - float((along**2 / values[used]).sum())
    return int(used.sum()), rest if rest > 1e-9 * square else 0.0


def factor_effects(df: DataFrame, value: str, factors: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """One row per factor: an F test of whether the midranks of `value` still depend on it
    when the other factors are held constant. Rows with a null value or factor are left out.

    f, p_value, partial_share and reject are null if the other factors fix this one, if there
    are as many parameters as rows, or if the factors explain the ranks fully."""
    complete = df.where(" and ".join(f"`{c}` is not null" for c in [value, *factors]))
    combinations = midranks(complete, value, factors).groupBy(*factors)
    combinations = stored(combinations.agg(F.count("*").alias("n"), F.sum("midrank").alias("s"), F.sum(F.col("midrank") ** 2).alias("ss")))
    n, total, squares = combinations.agg(F.sum("n"), F.sum("s"), F.sum("ss")).first()
    n = n or 0
    mean = total / n if n else 0.0
    levels = F.array(*[F.struct(F.lit(k).alias("factor"), F.col(c).cast("string").alias("level")) for k, c in enumerate(factors)])
    one = combinations.select("n", (F.col("s") - mean * F.col("n")).alias("s"), levels.alias("levels"), F.explode(levels).alias("a"))
    pairs = one.select("a", F.explode("levels").alias("b"), "n", "s").groupBy("a", "b").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).collect()

    places = {level: k for k, level in enumerate(sorted({tuple(r.a) for r in pairs}), 1)}  # 0 is the constant
    products, target = np.zeros((len(places) + 1,) * 2), np.zeros(len(places) + 1)
    products[0, 0] = n
    for a, b, count, rank in pairs:
        i, j = places[tuple(a)], places[tuple(b)]
        products[i, j] = count
        if i == j:
            products[0, i] = products[i, 0] = count
            target[i] = rank
    square = squares - n * mean * mean if n else 0.0
    square = square if n and square > 1e-9 * squares else 0.0
    parameters, rest = _fit(products, target, square)
    rows = []
    for k, factor in enumerate(factors):
        others = [0, *(place for level, place in places.items() if level[0] != k)]
        fewer, more_rest = _fit(products[np.ix_(others, others)], target[others], square)
        freedom, growth = parameters - fewer, max(0.0, more_rest - rest)
        tested = freedom > 0 and n > parameters and rest > 0
        f = growth / freedom / (rest / (n - parameters)) if tested else None
        rows.append((factor, n, freedom, f, n - parameters, growth / (growth + rest) if tested else None))
    tests = df.sparkSession.createDataFrame(rows, "factor string, n bigint, df bigint, f double, left bigint, partial_share double")
    tests = tests.withColumn("p_value", f_upper_tail(F.col("f"), F.col("df"), F.col("left")))
    return tests.select("factor", "n", "df", "f", "p_value", "partial_share", (F.col("p_value") < alpha).alias("reject"))
