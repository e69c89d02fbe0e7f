"""Selection of product records: the feed's query re-expressed as filters.

The feed was queried per date window for closed recalls distributed to the
target area. Here the same query runs over stored records: one pass, a
broadcast join to the fixed-size window table, and filters that Catalyst
pushes toward the Parquet scan where it can.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallkit import presets
from recallkit.functions import blank_to_null, matches_any_like, parse_date


def conform_strings(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Right-trim the string columns; empty and all-blank values become null.
    Other columns pass unchanged."""
    targets = set(cols)
    return df.select(*[blank_to_null(F.col(c)).alias(c) if c in targets else F.col(c) for c in df.columns])


def filter_status(df: DataFrame, status: str = presets.TARGET_STATUS, col: str = "status") -> DataFrame:
    """Keep rows whose status equals `status`."""
    return df.where(F.col(col) == F.lit(status))


def filter_wildcards(df: DataFrame, col: str, patterns: Sequence[str]) -> DataFrame:
    """Keep rows whose text matches any case-insensitive LIKE pattern."""
    return df.where(matches_any_like(col, patterns))


def filter_date_windows(
    df: DataFrame,
    windows: DataFrame,
    date_col: str,
    batch_col: str = "batch",
    window_col: str = "ds",
) -> DataFrame:
    """Keep rows whose parsed date lies in the inclusive bounds of the row's
    own window, among the active windows; tag each row with that window.

    The window table is small and of fixed size (one row per fetch window), so
    it is broadcast and the detail rows never shuffle."""
    active = windows.where(F.col("active")).select(
        F.col("batch").alias("_w_batch"), F.col("window_start").alias("_w_lo"), F.col("window_end").alias("_w_hi")
    )
    d = parse_date(F.col(date_col))
    joined = df.join(F.broadcast(active), F.col(batch_col) == F.col("_w_batch"), "inner")
    return (
        joined.where(d.between(F.col("_w_lo"), F.col("_w_hi")))
        .withColumn(window_col, F.col(batch_col))
        .drop("_w_batch", "_w_lo", "_w_hi")
    )


def tag_windows_of_date(df: DataFrame, windows: DataFrame, date_col: str, window_col: str = "ds") -> DataFrame:
    """Each row once for every active window whose inclusive bounds hold its date, tagged
    with that window. Rows whose date isn't valid or lies in no window are left out.

    An interval join on months: a window has a row for each month that it touches, and meets
    only the dates of that month. Spark broadcasts the windows if they are few."""
    bounds = windows.where(F.col("active") & (F.col("window_start") <= F.col("window_end"))).select(
        F.col("batch").alias("_window"), F.col("window_start").cast("date").alias("_lo"), F.col("window_end").cast("date").alias("_hi")
    )
    months = F.sequence(F.trunc("_lo", "month"), F.trunc("_hi", "month"), F.expr("interval 1 month"))
    dated = df.withColumn("_date", parse_date(date_col)).withColumn("_month", F.trunc("_date", "month"))
    held = dated.join(bounds.withColumn("_month", F.explode(months)), "_month").where(F.col("_date").between(F.col("_lo"), F.col("_hi")))
    return held.withColumn(window_col, F.col("_window")).drop("_month", "_date", "_lo", "_hi", "_window")


def select_window_records(
    records: DataFrame,
    windows: DataFrame,
    status: str = presets.TARGET_STATUS,
    patterns: Sequence[str] = presets.DISTRIBUTION_PATTERNS,
    fields: Sequence[str] = presets.RECORD_FIELDS,
) -> DataFrame:
    """Apply the feed query to raw records: right-trim every field, keep rows
    of an active window with the target status, a valid start date inside the
    window and a distribution text matching the area patterns.

    Repeated rows and rows in two windows stay, once per occurrence. Columns:
    the trimmed fields, page_id, ordinal_results and ds (the row's batch)."""
    # A cheap prefix test on the raw status column is pushed into the Parquet
    # scan; the exact test on the trimmed value follows.
    raw = records.where(F.col("status").startswith(status))
    trimmed = conform_strings(raw.select(*fields, "page_id", "ordinal_results", "batch"), fields)
    kept = filter_wildcards(filter_status(trimmed, status), "distribution_pattern", patterns)
    tagged = filter_date_windows(kept, windows, "recall_initiation_date")
    return tagged.select(*fields, "page_id", "ordinal_results", "ds")
