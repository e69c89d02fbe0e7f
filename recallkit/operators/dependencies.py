"""Which columns of a table fix which others, and for how many of its rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallkit.sources.tables import stored

#: Rows that one task counts, about.
TASK_ROWS = 200_000
#: The rows of a value that more than this share of all rows have are spread over many tasks.
COMMON_SHARE = 0.02

_COUNTS = "kind string, a int, b int, ax bigint, ay bigint, bx bigint, by bigint, n bigint"


def _numbered(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each row's value (x, y), and for each number a row that has it."""
    first, second = pd.factorize(x)[0].astype("int64"), pd.factorize(y)[0]
    numbers = pd.factorize(first * (second.max() + 1) + second)[0].astype("int64")
    rows = np.empty(numbers.max() + 1, "int64")
    rows[numbers] = np.arange(len(numbers))
    return numbers, rows


def _count_pairs(a: int, others: Sequence[int]):
    """Counts of the values of column `a` with those of each other column, over the rows of a task:

    whole   for a dependent b, what its most frequent values add, over values of a that lie here whole
    most    for a value of a (here the other column), its most rows with one such value of b
    part    rows of a common value of a with a value of b, of which other tasks may have more"""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = pd.concat([pd.DataFrame(), *frames])
        if table.empty:
            return
        column = lambda k: (table[f"x{k}"].to_numpy(), table[f"y{k}"].to_numpy())
        ax, ay = column(a)
        v, v_rows = _numbered(ax, ay)
        common = table["common"].to_numpy(bool)[v_rows]
        for b in others:
            bx, by = column(b)
            w, w_rows = _numbered(bx, by)
            pairs, n = np.unique(v * len(w_rows) + w, return_counts=True)
            pv, pw = np.divmod(pairs, len(w_rows))
            part, again = common[pv], ~common[pv] & (n > 1)
            i, j = v_rows[pv[part]], w_rows[pw[part]]
            yield pd.DataFrame({"kind": "part", "a": a, "b": b, "ax": ax[i], "ay": ay[i], "bx": bx[j], "by": by[j], "n": n[part]})
            most_v, most_w = np.ones(len(v_rows), "int64"), np.ones(len(w_rows), "int64")
            np.maximum.at(most_v, pv[again], n[again])
            np.maximum.at(most_w, pw[again], n[again])
            yield pd.DataFrame({"kind": ["whole"], "a": a, "b": b, "ax": 0, "ay": 0, "bx": 0, "by": 0, "n": (most_v - 1).sum()})
            j = w_rows[most_w > 1]
            yield pd.DataFrame({"kind": "most", "a": b, "b": a, "ax": bx[j], "ay": by[j], "bx": 0, "by": 0, "n": most_w[most_w > 1]})

    return run


def column_dependencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(determinant, dependent, determinant_values, fitting, share, holds) for each ordered pair
    of `columns`: fitting is the most rows that can be kept so that no value of the determinant
    occurs with two values of the dependent. Null is a value like any other.

    Each value of the determinant keeps one row at least, so only pairs of values that occur
    again add to that, and a column without repeated values needs no counts. Values are compared
    by 128-bit hashes, so that no long text is shuffled. Rows are shuffled once for each column,
    by its values and with the columns that have fewer, and each pair of columns is counted there
    in both directions. The rows of a common value go to many tasks, whose counts are added."""
    every = range(len(columns))
    half = lambda name, seed, k: F.xxhash64(F.lit(seed), F.col(columns[k]).isNull(), columns[k]).alias(f"{name}{k}")
    hashed = stored(df.select(*[half(name, seed, k) for k in every for name, seed in (("x", 1), ("y", 2))]))
    total = hashed.count()
    cells = F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"x{k}").alias("x"), F.col(f"y{k}").alias("y")) for k in every])
    values = hashed.select(F.inline(cells)).groupBy("k", "x", "y").agg(F.count("*").alias("n")).groupBy("k")
    common = F.collect_set(F.when(F.col("n") > COMMON_SHARE * total, F.col("x")))
    sizes = {r["k"]: r for r in values.agg(F.count("*").alias("values"), common.alias("common")).collect()}
    repeated = sorted((k for k in sizes if sizes[k]["values"] < total), key=lambda k: (-sizes[k]["values"], k))

    counts = []
    for i, a in enumerate(repeated[:-1]):
        rows = hashed.select(*[f"{name}{k}" for k in repeated[i:] for name in "xy"], F.col(f"x{a}").isin(sizes[a]["common"]).alias("common"))
        spread = rows.withColumn("part", F.when(F.col("common"), F.monotonically_increasing_id() % 1009))
        dealt = spread.repartition(1 + total // TASK_ROWS, f"x{a}", "part").drop("part")
        counts.append(dealt.mapInPandas(_count_pairs(a, repeated[i + 1 :]), _COUNTS))

    pairs = [(a, b, columns[a], columns[b], sizes[a]["values"] if total else 0) for a in every for b in every if a != b]
    table = df.sparkSession.createDataFrame(pairs, "a int, b int, determinant string, dependent string, determinant_values bigint")
    fitting = F.col("determinant_values")
    if counts:
        found = stored(reduce(DataFrame.unionByName, counts))
        parts = found.where("kind = 'part'").groupBy("a", "b", "ax", "ay", "bx", "by").agg(F.sum("n").alias("n")).where("n > 1")
        ways = [F.struct(F.col(a).alias("a"), F.col(b).alias("b"), F.col(f"{a}x").alias("ax"), F.col(f"{a}y").alias("ay"), F.col("n")) for a, b in ("ab", "ba")]
        most = found.where("kind = 'most'").select("a", "b", "ax", "ay", "n").unionByName(parts.select(F.inline(F.array(*ways))))
        most = most.groupBy("a", "b", "ax", "ay").agg(F.max("n").alias("n")).select("a", "b", (F.col("n") - 1).alias("n"))
        more = most.unionByName(found.where("kind = 'whole'").select("a", "b", "n")).groupBy("a", "b").agg(F.sum("n").alias("more"))
        table, fitting = table.join(more, ["a", "b"], "left"), fitting + F.coalesce("more", F.lit(0))
    share = F.try_divide(fitting, F.lit(total))
    return table.select("determinant", "dependent", "determinant_values", fitting.alias("fitting"), share.alias("share"), (fitting == total).alias("holds"))
