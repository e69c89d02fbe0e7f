"""Tables that a job writes once and reads again, and joins with small sides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallkit.session import scratch_path

#: A side of a join is broadcast only when its table is known to be smaller than this.
BROADCAST_BYTES = 32 * 1024 * 1024
#: Rows go to Python workers in batches of about this size, whatever the length of texts. Each
#: task holds a few of them at once, in the executor and in the worker.
BATCH_BYTES = 4 * 1024 * 1024
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` as a table in the folder that all executors share: later steps read
    it instead of repeating the work, also after an executor is lost, and Spark
    knows its true size when it plans joins with it."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_BATCH_SETTING, before)
    return spark.read.schema(df.schema).parquet(path)


def size_in_bytes(df: DataFrame) -> int:
    """Spark's estimate for `df`; for a table just written, the size of its files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """`df` marked for broadcast if its written table is small; otherwise as it
    is, so that Spark shuffles both sides of the join and splits skewed keys."""
    return F.broadcast(df) if size_in_bytes(df) <= max_bytes else df
