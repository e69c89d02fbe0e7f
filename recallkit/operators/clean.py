"""Completeness split, survivor choice and derived event columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallkit import presets
from recallkit.functions import (
    classify_text,
    count_missing,
    days_between,
    map_region,
    parse_date,
    proper_case,
    recode_values,
    year_prefix,
)

MISSING = "_n_missing"


def split_complete(df: DataFrame, required: Sequence[str] = presets.REQUIRED_FIELDS) -> tuple[DataFrame, DataFrame]:
    """Split rows into (complete, rejected): a row is rejected when any
    required column is null. The two parts together are exactly the input."""
    counted = df.withColumn(MISSING, count_missing(required))
    complete = counted.where(F.col(MISSING) == 0).drop(MISSING)
    rejected = counted.where(F.col(MISSING) > 0).drop(MISSING)
    return complete, rejected


def first_per_key(df: DataFrame, key: str, order_by: Sequence[str], keep: Sequence[str] | None = None) -> DataFrame:
    """Keep, per `key`, the row that comes first by `order_by` (ascending).

    Written as a `min` over a struct whose leading fields are the order
    columns, so Spark aggregates partially on the map side: a key holding a
    large share of the rows is reduced inside each input partition before the
    shuffle and never lands whole in one task. The order must be total over
    distinct rows; rows equal in it must be copies."""
    keep = [c for c in dict.fromkeys(keep if keep is not None else df.columns) if c != key]
    payload = [c for c in keep if c not in order_by]
    first = F.min(F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in payload])).alias("_first")
    out = df.groupBy(key).agg(first)
    return out.select(key, *[F.col(f"_first.{c}").alias(c) for c in keep])


def with_date_parts(df: DataFrame, start: str = "recall_initiation_date", end: str = "termination_date") -> DataFrame:
    """Add date1year (first four characters of the start date) and the
    strictly parsed dates date1 and date4."""
    return df.withColumns(
        {
            "date1year": year_prefix(start),
            "date1": parse_date(start),
            "date4": parse_date(end),
        }
    )


def derive_event_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """From survivor rows, the event table's 23 columns (then any `keep`
    columns): proper-cased voluntary status, shortened notification, date
    parts, region, duration in days and general reason."""
    fixed = df.withColumns(
        {
            "voluntary_mandated": proper_case("voluntary_mandated"),
            "initial_firm_notification": recode_values("initial_firm_notification", presets.NOTIFICATION_RECODE),
        }
    )
    dated = with_date_parts(fixed)
    derived = dated.withColumns(
        {
            "usda_region": map_region("state"),
            "days": days_between("date1", "date4"),
            "general_reason": classify_text("reason_for_recall"),
        }
    )
    return derived.select(*presets.EVENT_COLUMNS, *keep)
