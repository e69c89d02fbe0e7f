"""Keeping a stored event table current without rebuilding it.

- `merge_pages`: upsert the records of newly received JSON pages.
- `resumable_build`: a build that, stopped at any moment, can be run again
  and ends with the tables of one uninterrupted run.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recallkit.operators.select import select_window_records
from recallkit.plans import received
from recallkit.plans.events import event_build
from recallkit.session import scratch_path
from recallkit.sources import feed
from recallkit.sources.json_pages import flatten_parsed_pages, is_parseable, parse_pages, unparseable_parsed_pages
from recallkit.sources.tables import is_committed, latest_text, publish_text, read_table, stored, table_version, write_table


def _one_delivery_per_page(pages: DataFrame) -> DataFrame:
    """Of several deliveries of a page, a valid one if there is any, then the latest."""
    order = [F.col("p.valid").desc(), F.col("fetched_at").desc_nulls_last(), F.col("length").desc_nulls_last(), F.xxhash64("p")]
    first = F.row_number().over(Window.partitionBy("page_id").orderBy(*order))
    return pages.withColumn("_n", first).where("_n = 1").drop("_n")


def merge_pages(spark: SparkSession, table: str, bodies: DataFrame, windows: DataFrame) -> None:
    """Add JSON page bodies to the event table in the folder `table` (see `received`).

    Page records are selected and split exactly as in a full build. Pages taken in before are
    skipped, and of several deliveries of a page one counts, so a page that comes twice changes
    nothing. Only valid pages count as taken in: a damaged one is when it comes again whole.
    The list of pages is written last. A merge that was stopped before that runs again, and
    what it adds twice is read once."""
    bodies = bodies.join(received.read(spark, table, "pages"), "page_id", "left_anti")
    # Each body is parsed once. Records, quarantine and the list of pages read the written result.
    pages = stored(_one_delivery_per_page(parse_pages(bodies)))
    received.add(table, "quarantine", unparseable_parsed_pages(pages))
    received.add_records(table, select_window_records(flatten_parsed_pages(pages), windows), "pages")
    received.add(table, "pages", pages.where(is_parseable(F.col("p"))).select("page_id"))


def merge_page_updates_into_events(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Write the event table of the flattened records, merge the feed folder's JSON
    pages into it, and return it."""
    table = table or scratch_path(spark, "events")
    received.add_records(table, event_build(spark, root).selected, "records")
    merge_pages(spark, table, feed.read_page_bodies(spark, root), feed.read_windows(spark, root))
    return received.read_events(spark, table)


# Resumable build.

MANIFEST = "_MANIFEST"
COMMITTED = "_COMMITTED"


def _inputs(spark: SparkSession, root: str) -> dict:
    paths = {name: feed.table_path(root, name) for name in (feed.RECORDS, feed.WINDOWS)}
    return {name: [path, *table_version(spark, path)] for name, path in paths.items()}


def resumable_build(spark: SparkSession, root: str, out_dir: str) -> dict:
    """Build the event and reject tables under `out_dir` so that a stop at
    any moment leaves nothing half visible and a rerun finishes the job.

    A run works in an attempt folder named in a manifest. Each table is
    written with Spark's commit protocol and counts as done only with its
    `_SUCCESS` marker; a rerun on the same inputs resumes the latest attempt
    and writes only the tables still missing. Readers see a table only after
    a new `_COMMITTED` pointer version names the finished attempt; pointers
    are published by an atomic rename and never deleted. Returns the
    committed paths."""
    out_dir = out_dir.rstrip("/")
    inputs = _inputs(spark, root)
    manifest = latest_text(spark, out_dir, MANIFEST)
    state = json.loads(manifest) if manifest else None
    if not state or state.get("inputs") != inputs:
        state = {"inputs": inputs, "attempt": uuid.uuid4().hex}
        publish_text(spark, out_dir, MANIFEST, json.dumps(state, sort_keys=True))
    attempt = f"{out_dir}/attempts/{state['attempt']}"
    build = event_build(spark, root)
    paths = {"events": f"{attempt}/events", "rejects": f"{attempt}/rejects"}
    if not is_committed(spark, paths["events"]):
        write_table(build.events, paths["events"])
    if not is_committed(spark, paths["rejects"]):
        write_table(build.rejected, paths["rejects"])
    publish_text(spark, out_dir, COMMITTED, json.dumps(paths, sort_keys=True))
    return paths


def committed_tables(spark: SparkSession, out_dir: str) -> dict | None:
    """Paths of the last committed build under `out_dir`, or None."""
    text = latest_text(spark, out_dir.rstrip("/"), COMMITTED)
    return json.loads(text) if text else None


def rebuild_after_stop(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run (or resume) the resumable build and return the committed event table."""
    out_dir = out_dir or scratch_path(spark, "rebuild")
    paths = resumable_build(spark, root, out_dir)
    return read_table(spark, paths["events"])
