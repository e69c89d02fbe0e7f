"""Streaming maintenance of the event table.

Records (or JSON page bodies) arrive as Parquet files anywhere under a folder. A file
stream picks them up in batches, and each batch adds to the event table (see
`plans.received`) under its number. The stream's checkpoint tells which files were
consumed. A batch that is replayed after a failure adds what it did before, which is read once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recallkit import presets
from recallkit.operators.select import select_window_records
from recallkit.plans import received
from recallkit.plans.events import event_build
from recallkit.plans.incremental import merge_pages
from recallkit.session import scratch_path
from recallkit.sources import feed

RECORD_STREAM_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType(), True) for f in presets.RECORD_FIELDS]
    + [
        T.StructField("page_id", T.LongType(), True),
        T.StructField("ordinal_results", T.IntegerType(), True),
        T.StructField("batch", T.StringType(), True),
    ]
)

BODY_STREAM_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType(), True),
        T.StructField("batch", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

#: Bytes of files that one micro-batch takes at most, so that a long backlog comes in parts.
BYTES_PER_TRIGGER = 64 * 1024**3


def _file_stream(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    """The Parquet files of `source`, a file or a folder with any folders inside."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    limit = ("maxFilesPerTrigger", str(max_files)) if max_files else ("maxBytesPerTrigger", str(BYTES_PER_TRIGGER))
    return reader.option(*limit).parquet(source)


def _consume(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Pass everything that the stream has now to `write` in batches, then stop."""
    query = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def run_record_stream(spark: SparkSession, source: str, windows: DataFrame, table: str, max_files_per_trigger: int | None = None) -> None:
    """Add every record file now at `source` to the event table in the folder `table`, then
    stop. Run again with the same folder to take in new files, or to resume after a failure."""

    def write(batch: DataFrame, number: int) -> None:
        received.add_records(table, select_window_records(batch, windows), f"records-{number}")

    stream = _file_stream(spark, source, RECORD_STREAM_SCHEMA, max_files_per_trigger)
    _consume(stream, write, f"{table.rstrip('/')}/_checkpoint_records")


def run_body_stream(spark: SparkSession, source: str, windows: DataFrame, table: str, max_files_per_trigger: int | None = None) -> None:
    """Merge every file of JSON page bodies now at `source` into the event table in the folder `table`."""
    stream = _file_stream(spark, source, BODY_STREAM_SCHEMA, max_files_per_trigger)
    write = lambda batch, _: merge_pages(batch.sparkSession, table, batch, windows)
    _consume(stream, write, f"{table.rstrip('/')}/_checkpoint_bodies")


def stream_recall_events(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Maintain the event table from the product records read as a stream;
    returns the table once every record has arrived."""
    table = table or scratch_path(spark, "streamed-events")
    run_record_stream(spark, feed.table_path(root, feed.RECORDS), feed.read_windows(spark, root), table)
    return received.read_events(spark, table)


def stream_yearly_reason_counts(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Events by start year and general reason while records stream in. They are counted when
    they are read, since a late record can still change an event's year and reason."""
    events = stream_recall_events(spark, root, table)
    return events.groupBy("date1year", "general_reason").agg(F.count("*").alias("n"))


def stream_page_bodies_into_events(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Start from the event table of the flattened records and keep it current while
    JSON page bodies stream in."""
    table = table or scratch_path(spark, "streamed-pages")
    received.add_records(table, event_build(spark, root).selected, "records")
    run_body_stream(spark, feed.table_path(root, feed.PAGE_BODIES), feed.read_windows(spark, root), table)
    return received.read_events(spark, table)
