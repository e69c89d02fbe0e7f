"""From raw documents to a sharded training corpus.

Each stage gets the documents that the one before it kept, as a table in the folder
shared by the cluster. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recallkit.llm.contained_items import drop_contaminated
from recallkit.llm.mixture import sample_to_weights
from recallkit.llm.quality import drop_low_quality
from recallkit.llm.shards import shard_documents
from recallkit.llm.similar_sets import drop_similar
from recallkit.llm.tables import documents, written

#: Share of the tokens that the mixture keeps: what is over comes from sources above their weight.
MIXED_SHARE = 0.9
SHARDS = [1.0] * 16


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier learned from the labels takes for good."""
    return drop_low_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose 5-word shingles agree to 80 %."""
    return drop_similar(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of each source up to its share of the mixture."""
    return sample_to_weights(docs, MIXED_SHARE)


def in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, each with its shard."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("quality", good_quality),
    ("near duplicates", one_of_similar),
    ("decontamination", without_benchmarks),
    ("mixing", mixed_sources),
    ("sharding", in_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
