"""Readers for the recall feed tables stored as Parquet.

Every reader takes the folder that holds the tables and returns a lazy
DataFrame; column pruning and filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORDS = "recall_records"
PAGES = "recall_pages"
PAGE_BODIES = "page_bodies"
WINDOWS = "fetch_windows"
OUTLINES = "area_outlines"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table of the feed folder."""
    return spark.read.parquet(table_path(root, name))


def read_records(spark: SparkSession, root: str) -> DataFrame:
    """Flattened product records, one row per record as delivered (repeats kept)."""
    return read_feed_table(spark, root, RECORDS)


def read_windows(spark: SparkSession, root: str) -> DataFrame:
    """The fetch date windows with their inclusive bounds and active flag."""
    return read_feed_table(spark, root, WINDOWS)


def fetch_time_as_timestamp(df: DataFrame, col: str = "fetched_at") -> DataFrame:
    """The fetch time as a session-zone timestamp. Parquet files that store it
    without a zone are read as TIMESTAMP_NTZ; the wall-clock value is kept."""
    if isinstance(df.schema[col].dataType, T.TimestampNTZType):
        return df.withColumn(col, F.col(col).cast("timestamp"))
    return df


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per page the feed delivered."""
    return fetch_time_as_timestamp(read_feed_table(spark, root, PAGES))


def read_page_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Pages delivered later as raw JSON text."""
    return fetch_time_as_timestamp(read_feed_table(spark, root, PAGE_BODIES))


def read_outlines(spark: SparkSession, root: str) -> DataFrame:
    """Map outline vertices of states and countries."""
    return read_feed_table(spark, root, OUTLINES)
