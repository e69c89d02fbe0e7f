"""Audits of the feed: what each window and page delivered, and how copies differ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recallkit import presets
from recallkit.functions import blank_to_null, classify_text, count_missing, days_between, parse_date


def share_within(df: DataFrame, by: Sequence[str], level: str, count_col: str = "rows", share_col: str = "share") -> DataFrame:
    """Rows per (by..., level) with the share of the `by` group, in percent."""
    counts = df.groupBy(*by, level).agg(F.count(F.lit(1)).cast("bigint").alias(count_col))
    den = F.sum(count_col).over(Window.partitionBy(*by))
    return counts.withColumn(share_col, F.lit(100.0) * F.col(count_col) / den)


def status_by_window(records: DataFrame) -> DataFrame:
    """Raw records per (batch, trimmed status) with the share of the batch."""
    return share_within(records.select("batch", blank_to_null("status").alias("status")), ["batch"], "status")


def missing_field_counts(selected: DataFrame, required: Sequence[str] = presets.REQUIRED_FIELDS) -> DataFrame:
    """Selected rows per (window, number of missing required fields)."""
    counted = selected.select("ds", count_missing(required).alias("n_missing"))
    return share_within(counted, ["ds"], "n_missing", count_col="records")


def window_completeness(
    windows: DataFrame, selected: DataFrame, survivor_windows: DataFrame, required: Sequence[str] = presets.REQUIRED_FIELDS
) -> DataFrame:
    """Per active window: selected, complete and rejected rows, and the events
    whose surviving row came from it. Windows without rows show zeros."""
    flags = selected.select("ds", (count_missing(required) == 0).alias("_ok"))
    counts = flags.groupBy("ds").agg(
        F.count(F.lit(1)).alias("selected"),
        F.sum(F.col("_ok").cast("long")).alias("complete"),
        F.sum((~F.col("_ok")).cast("long")).alias("rejected"),
    )
    surv = survivor_windows.groupBy("ds").agg(F.count(F.lit(1)).alias("survivors"))
    active = windows.where(F.col("active")).select("batch")
    # The window table has one row per fetch window and does not grow.
    out = F.broadcast(active).join(counts, F.col("batch") == counts["ds"], "left").drop("ds")
    out = out.join(surv, out["batch"] == surv["ds"], "left").drop("ds")
    return out.select(
        "batch",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("selected", "complete", "rejected", "survivors")],
    )


def first_n_per_window(selected: DataFrame, n: int = 1000) -> DataFrame:
    """The first n selected rows of each window by (start date, recall
    number, page, position), numbered from 1. Spark limits each window group
    partially before the shuffle, so a large window never sorts whole."""
    order = ["recall_initiation_date", "recall_number", "page_id", "ordinal_results"]
    w = Window.partitionBy("ds").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    ranked = selected.withColumn("position", F.row_number().over(w))
    return ranked.where(F.col("position") <= n).select(
        F.col("ds").alias("batch"),
        F.col("position").cast("int").alias("position"),
        "recall_number",
        "event_id",
        "recall_initiation_date",
        "page_id",
        "ordinal_results",
    )


def window_overlap_copies(selected: DataFrame) -> DataFrame:
    """Records selected in two or more windows: the sorted window names (at
    most the number of windows) and the number of selected copies."""
    g = selected.groupBy("recall_number").agg(
        F.array_sort(F.collect_set("ds")).alias("batches"), F.count(F.lit(1)).cast("bigint").alias("copies")
    )
    return g.where(F.size("batches") >= 2)


def event_product_counts(complete: DataFrame) -> DataFrame:
    """Per event: complete rows, distinct products and distinct windows."""
    return complete.groupBy("event_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("recall_number").cast("bigint").alias("products"),
        F.count_distinct("ds").cast("bigint").alias("batches"),
    )


def conflicting_reasons(complete: DataFrame, events: DataFrame) -> DataFrame:
    """Events whose complete rows hold two or more distinct reason texts, with
    the surviving row's reason and general reason. A text is classified once for
    each event that has it."""
    texts = complete.groupBy("event_id", "reason_for_recall").agg(F.count(F.lit(1)).alias("products"))
    per_event = texts.groupBy("event_id").agg(
        F.sum("products").alias("products"),
        F.count("reason_for_recall").alias("reasons"),
        F.count_distinct(classify_text("reason_for_recall")).cast("bigint").alias("general_reasons"),
    )
    conflicts = per_event.where(F.col("reasons") >= 2)
    surv = events.select(
        "event_id",
        F.col("reason_for_recall").alias("survivor_reason"),
        F.col("general_reason").alias("survivor_general_reason"),
    )
    return conflicts.join(surv, "event_id", "left")


def record_versions(records: DataFrame, fields: Sequence[str] = presets.RECORD_FIELDS) -> DataFrame:
    """Per (recall_number, batch) whose rows are not all equal in `fields`
    (compared raw, null equal to null): the number of distinct versions and
    the sorted names of the fields that vary.

    Only a key with two or more rows can have versions, so rows are first
    counted per key (a shuffle of the keys alone, combined map-side), and a
    semi join keeps the whole rows of those keys only; distinct rows are then
    found among them. A small key set is broadcast, so only rows of repeated
    keys are shuffled; a large one is joined by shuffling on the key, which
    partitioning then also serves the distinct. A field varies when its min and max differ or when it is null
    in some versions only, so no per-field distinct count is needed."""
    keys = ["recall_number", "batch"]
    repeated = records.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") >= 2).select(*keys)
    # The feed never leaves recall_number or batch null, so a plain key join
    # loses no rows and keeps the partitioning on the keys themselves.
    candidates = records.join(repeated, keys, "left_semi")
    versions = candidates.select(*keys, *[f for f in fields if f not in keys]).distinct()
    payload = [f for f in fields if f not in keys]
    aggs = [F.count(F.lit(1)).cast("bigint").alias("versions")]
    for f in payload:
        aggs += [
            F.min(f).alias(f"min__{f}"),
            F.max(f).alias(f"max__{f}"),
            F.count(f).alias(f"n__{f}"),
        ]
    g = versions.groupBy(*keys).agg(*aggs).where(F.col("versions") > 1)
    varying = [
        F.when(
            (F.col(f"min__{f}") != F.col(f"max__{f}"))
            | ((F.col(f"n__{f}") > 0) & (F.col(f"n__{f}") < F.col("versions"))),
            F.lit(f),
        )
        for f in payload
    ]
    return g.select(*keys, "versions", F.array_sort(F.filter(F.array(*varying), lambda x: x.isNotNull())).alias("fields"))


def page_fetch_audit(pages: DataFrame, flat_records: DataFrame, json_records: DataFrame) -> DataFrame:
    """Per (batch, delivery) of the page list: pages, second fetches, empty
    pages, records announced, records received and the fetch time span.
    Received counts flat rows for flat pages and parsed records for JSON
    pages, matched by page_id."""
    flat = flat_records.groupBy("page_id").agg(F.count(F.lit(1)).alias("_flat"))
    js = json_records.groupBy("page_id").agg(F.count(F.lit(1)).alias("_json"))
    p = pages.join(flat, "page_id", "left").join(js, "page_id", "left")
    received = F.when(F.col("delivery") == "json", F.coalesce("_json", F.lit(0))).otherwise(F.coalesce("_flat", F.lit(0)))
    return p.groupBy("batch", "delivery").agg(
        F.count(F.lit(1)).cast("bigint").alias("pages"),
        F.sum((F.col("attempt") == 2).cast("long")).cast("bigint").alias("refetched"),
        F.sum((F.col("n_results") == 0).cast("long")).cast("bigint").alias("empty_pages"),
        F.sum("n_results").cast("bigint").alias("announced"),
        F.sum(received).cast("bigint").alias("received"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )


def case_collisions(records: DataFrame, col: str, normalize, min_spellings: int = 1) -> DataFrame:
    """Per normalised value of a trimmed text column: the distinct raw
    spellings that map to it (sorted), their number and their row count;
    only values with at least `min_spellings` spellings.

    Rows are first reduced to one per raw spelling (partially aggregated
    before the shuffle), so a value held by a large share of the rows costs
    one row per spelling, and the list per value holds spellings only."""
    trimmed = records.select(blank_to_null(col).alias("_raw")).where(F.col("_raw").isNotNull())
    spellings = trimmed.groupBy("_raw").agg(F.count(F.lit(1)).alias("_n"))
    out = spellings.groupBy(normalize(F.col("_raw")).alias("proper")).agg(
        F.array_sort(F.collect_list("_raw")).alias("variants"),
        F.count(F.lit(1)).cast("bigint").alias("spellings"),
        F.sum("_n").cast("bigint").alias("rows"),
    )
    return out.where(F.col("spellings") >= min_spellings) if min_spellings > 1 else out


def window_date_coverage(windows: DataFrame, records: DataFrame, selected: DataFrame) -> DataFrame:
    """Per fetch window: its raw records split by where their start date falls
    (undated, before, inside, after the window), the first and last raw start
    dates, and the selected rows with their first and last start dates and the
    days left uncovered at each end of the window.

    Records sitting in a window that does not hold their start date show up
    as before or after counts. Both inputs reduce to one row per window by
    partial aggregation before any shuffle; the window table has one row per
    fetch request and does not grow with the records."""
    w = F.broadcast(windows.select("batch", "window_start", "window_end", "active"))
    dated = records.select("batch", parse_date(blank_to_null("recall_initiation_date")).alias("_d"))
    dated = dated.join(w, "batch", "left")
    d, lo, hi = F.col("_d"), F.col("window_start"), F.col("window_end")
    raw = dated.groupBy("batch").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(d.isNull()).alias("undated"),
        F.count_if(d < lo).alias("before_window"),
        F.count_if(d.between(lo, hi)).alias("inside_window"),
        F.count_if(d > hi).alias("after_window"),
        F.min(d).alias("first_start"),
        F.max(d).alias("last_start"),
    )
    sel = (
        selected.select("ds", parse_date("recall_initiation_date").alias("_d"))
        .groupBy("ds")
        .agg(F.count(F.lit(1)).alias("selected"), F.min("_d").alias("first_selected"), F.max("_d").alias("last_selected"))
    )
    out = w.join(raw, "batch", "left").join(sel, F.col("batch") == sel["ds"], "left").drop("ds")
    raw_counts = ["records", "undated", "before_window", "inside_window", "after_window"]
    return out.select(
        "batch",
        "window_start",
        "window_end",
        "active",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in raw_counts],
        "first_start",
        "last_start",
        F.coalesce(F.col("selected"), F.lit(0)).cast("bigint").alias("selected"),
        "first_selected",
        "last_selected",
        days_between("window_start", "first_selected").alias("days_before_first"),
        days_between("last_selected", "window_end").alias("days_after_last"),
    )


def version_changes(
    before: DataFrame,
    after: DataFrame,
    key: str,
    watched: Sequence[tuple[str, str]],
    shown: Sequence[str] = (),
) -> DataFrame:
    """Rows of two versions of a keyed table (one row per key in each) that
    were added, removed or changed in any watched column.

    `watched` pairs a column with the word naming it in `change`; a changed row
    lists the words of its changed columns joined by ' and ', in the given
    order, and null equals null. `shown` columns are reported from both sides
    without being compared. Output: key, change, then <col>_before and
    <col>_after for each watched and shown column. The versions meet in one
    full outer join on the key; with one row per key on each side no key is
    hot."""
    watched_cols = [c for c, _ in watched]
    cols = watched_cols + [c for c in shown if c not in watched_cols]
    b = before.select(F.col(key), *[F.col(c).alias(f"{c}_before") for c in cols], F.lit(True).alias("_in_before"))
    a = after.select(F.col(key), *[F.col(c).alias(f"{c}_after") for c in cols], F.lit(True).alias("_in_after"))
    both = b.join(a, key, "full_outer")
    changed = [F.when(~F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after")), F.lit(word)) for c, word in watched]
    change = (
        F.when(F.col("_in_before").isNull(), F.lit("added"))
        .when(F.col("_in_after").isNull(), F.lit("removed"))
        .otherwise(F.nullif(F.concat_ws(" and ", *changed), F.lit("")))
    )
    pairs = [F.col(f"{c}_{side}") for c in cols for side in ("before", "after")]
    return both.select(key, change.alias("change"), *pairs).where(F.col("change").isNotNull())
