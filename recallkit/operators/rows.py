"""The first rows of a table in a given order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first n rows by `order_by`, numbered from 1 as `position`
    (a top-n per partition, then one merge)."""
    order = [F.col(k).asc_nulls_first() for k in order_by]
    first = df.orderBy(*order).limit(n)
    return first.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *df.columns)
