"""Benchmark items that occur inside documents, however long the documents are.

MinHash containment search with documents partitioned by size: the larger a set
of shingles, the more bins its signature has, so that an item of a few shingles
still meets its own in a very long document. A signature keeps the smallest hash
of each bin; a bin holds the hashes that begin with the same bits. Documents
that share a signature value with an item are candidates, and the exact share of
the item's shingles that they contain decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallkit.llm.tables import broadcast_if_small, documents, written
from recallkit.llm.words import shingle_sets

#: Bins of a signature for each shingle of the largest set in its size class. A shared
#: shingle is missing from a signature with a chance of at most 1 in 32: an item of
#: which a document has four shingles is overlooked once in a million times.
BINS_PER_SHINGLE = 16
#: Items of at most so many shingles are looked for among all hashes of a document, whether or not they are in its signature.
FEW_SHINGLES = 8
#: Bits of the table that tells which hashes occur in any item; its size is fixed.
FILTER_BITS = 23


def _agreeing_bits(hashes: np.ndarray) -> np.ndarray:
    """How many first bits each of the sorted hashes has in common with the one before it."""
    differ = hashes[1:] ^ hashes[:-1]
    return np.r_[-1, 63 - np.floor(np.log2(differ.astype(np.float64))).astype(np.int64)] if len(hashes) else np.zeros(0, np.int64)


def _class_bits(size: int) -> int:
    """Sets of the same power-of-two size class have signatures with 2 ** this many bins."""
    return int(size - 1).bit_length() + int(BINS_PER_SHINGLE - 1).bit_length()


def _item_shingles(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes = [], [np.zeros(0, np.uint64)]
            for k, shingles in shingle_sets(batch.column(1), width):
                ids += [batch.column(0)[k].as_py()] * len(shingles)
                hashes.append(shingles)
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(np.concatenate(hashes).view(np.int64))], ["item_id", "shingle"])

    return run


def _item_signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each hash of an item with the least number of bits at which it is the smallest of its bin."""
    for batch in batches:
        ids, hashes, bits = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for item, shingles in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            sorted_hashes = np.sort(np.array(shingles, np.int64).view(np.uint64))
            ids += [item] * len(sorted_hashes)
            hashes.append(sorted_hashes)
            bits.append((_agreeing_bits(sorted_hashes) + 1) * (len(sorted_hashes) > FEW_SHINGLES))
        yield pa.record_batch(
            [pa.array(ids, pa.int64()), pa.array(np.concatenate(hashes).view(np.int64)), pa.array(np.concatenate(bits).astype(np.int32))],
            ["item_id", "shingle", "from_bits"],
        )


def _hash_filter(shingles: DataFrame) -> np.ndarray:
    """A bit for each value of the last FILTER_BITS bits of a hash: whether any of `shingles` ends so."""
    low = F.col("shingle").bitwiseAND((1 << FILTER_BITS) - 1)
    words = shingles.select(F.shiftright(low, 6).alias("word"), F.expr("shiftleft(1L, cast(shingle & 63 as int))").alias("bit"))
    words = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    known = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    known[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return known


def _document_hashes(width: int, known: np.ndarray, always: np.ndarray | None):
    """Of each document, the hashes that some item may have: those in its signature and those in
    the filter `always`, or all without one."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes, bits = [], [np.zeros(0, np.uint64)], []
            for k, shingles in shingle_sets(batch.column(1), width):
                low = (shingles & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
                passes = lambda bits: (bits[low >> 6] >> (low & 63).astype(np.uint64)) & np.uint64(1) == 1
                keep = passes(known)
                if not keep.any():
                    continue
                own_bits = _class_bits(len(shingles))
                if always is not None:
                    keep &= (_agreeing_bits(shingles) < own_bits) | passes(always)
                found = shingles[keep]
                ids += [batch.column(0)[k].as_py()] * len(found)
                bits += [own_bits] * len(found)
                hashes.append(found)
            yield pa.record_batch(
                [pa.array(ids, pa.int64()), pa.array(np.concatenate(hashes).view(np.int64)), pa.array(bits, pa.int32())],
                ["doc_id", "shingle", "bits"],
            )

    return run


def contained_items(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, n_shared, n_item, containment) for each item of which a
    document contains at least `percent` % of the distinct `width`-word shingles.

    `docs` has doc_id and text, `items` item_id and text; other columns are
    ignored. Rows without id are left out, those with equal ids count as one
    text. A null text or one without words contains nothing and is in nothing.
    Upper and lower case are the same. An item of fewer than `width` words is only in texts of exactly its words.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"))
    items = items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text"))
    shingles = written(items.mapInArrow(_item_shingles(width), "item_id long, shingle long").distinct(), "items")
    sizes = shingles.groupBy("item_id").agg(F.count("*").alias("n_item"))

    known, few = _hash_filter(shingles), _hash_filter(shingles.join(sizes.where(F.col("n_item") <= FEW_SHINGLES), "item_id", "left_semi"))
    signatures = shingles.groupBy("item_id").agg(F.collect_list("shingle").alias("shingles"))
    signatures = written(signatures.mapInArrow(_item_signatures, "item_id long, shingle long, from_bits int"), "signatures")
    kinds = "doc_id long, shingle long, bits int"
    met = docs.mapInArrow(_document_hashes(width, known, few), kinds)
    met = met.join(broadcast_if_small(signatures), "shingle").where("bits >= from_bits")
    candidates = written(met.select("doc_id", "item_id").distinct(), "candidates")

    texts = docs.join(broadcast_if_small(written(candidates.select("doc_id").distinct(), "texts")), "doc_id", "left_semi")
    whole = texts.mapInArrow(_document_hashes(width, known, None), kinds).select("doc_id", "shingle")
    shared = whole.join(broadcast_if_small(shingles), "shingle").distinct().groupBy("doc_id", "item_id").agg(F.count("*").alias("n_shared"))
    exact = shared.join(candidates, ["doc_id", "item_id"], "left_semi").join(sizes, "item_id")
    exact = exact.where(F.col("n_shared") * 100 >= F.col("n_item") * percent)
    return exact.select("doc_id", "item_id", "n_shared", "n_item", (F.col("n_shared") / F.col("n_item")).alias("containment"))


def benchmark_items_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item found in a document: 80 % of its 5-word shingles or more."""
    return contained_items(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def drop_contaminated(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """`docs` without the documents that contain an item."""
    found = written(contained_items(docs, items, width, percent).select("doc_id").distinct(), "contaminated")
    return docs.join(broadcast_if_small(found), "doc_id", "left_anti")
