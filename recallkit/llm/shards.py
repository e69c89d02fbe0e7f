"""Dealing records to weighted shards so that few move when shards are added."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recallkit.llm.tables import documents, written

#: Records numbered by one task at a time.
ROWS_PER_RUN = 250_000


def rendezvous_shard(key: Column, weights: list[float], seed: int = 0) -> Column:
    """The shard, from 0, that wins `key`: each shard draws a number u in (0, 1)
    from a hash of the key and its own number, and the largest weight / -ln(u) wins.

    A shard's draw depends on nothing but the key, the shard and its weight. So a
    new shard only takes records that it wins, and no record moves between others.
    A null key is a key like any other.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")

    def draw(shard: int) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(shard), key), 11)
        return F.lit(float(weights[shard])) / -F.log((bits + F.lit(0.5)) / F.lit(float(2**53)))

    return F.greatest(*[F.struct(draw(s).alias("score"), F.lit(s).alias("shard")) for s in range(len(weights))])["shard"] if len(weights) > 1 else F.lit(0)


def numbered(rows: DataFrame, shard: str, key: list[str], slot: str = "slot") -> DataFrame:
    """`rows` with a gapless number from 0 within each shard. A shard is cut into
    runs by a hash of the key; runs are numbered in parallel, and each starts where
    the ones before it end. `rows` should be a written table, as it is read twice."""
    runs = max(1, -(-rows.count() // ROWS_PER_RUN))
    rows = rows.withColumn("_run", F.pmod(F.xxhash64(F.lit("run"), *key), F.lit(runs)))
    before = Window.partitionBy(shard).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    first = rows.groupBy(shard, "_run").agg(F.count("*").alias("_n"))
    first = first.select(shard, "_run", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy(shard, "_run").orderBy(*key)) - 1
    return rows.withColumn("_at", within).join(first, [shard, "_run"]).withColumn(slot, F.col("_first") + F.col("_at")).drop("_run", "_at", "_first")


def assign_shards(docs: DataFrame, weights: list[float], seed: int = 0) -> DataFrame:
    """Per row of `docs` (doc_id, text): its size in UTF-8 bytes plus 1, the CRC-32
    of the text, its shard, its slot in it, and its shard if one more of average
    weight were added.

    The doc_id and the shards alone decide, so rows with equal ids share a shard;
    they get slots of their own. A null text counts as an empty one. Other
    columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    more = [*weights, sum(weights) / len(weights)]
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), weights, seed).alias("shard"),
        rendezvous_shard(F.col("doc_id"), more, seed).alias("grown_shard"),
    )
    out = numbered(written(rows, "shards"), "shard", ["doc_id", "text_crc32", "size"])
    return out.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 equal shards, and its shard if there were 17."""
    return assign_shards(documents(spark, folder), [1.0] * 16)


def shard_documents(docs: DataFrame, weights: list[float], seed: int = 0) -> DataFrame:
    """`docs` with the shard of each row, which replaces a column of that name."""
    return docs.withColumn("shard", rendezvous_shard(F.col("doc_id"), weights, seed))
