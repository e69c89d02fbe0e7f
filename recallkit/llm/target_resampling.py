"""Drawing documents that resemble a target, by importance resampling on hashed n-grams.

Every run of words falls into one of a fixed number of buckets. How much more often the
target uses a bucket than the corpus is the bucket's gain, and a document weighs the sum
of the gains of its n-grams. Adding Gumbel noise to the weights and taking the highest
draws without replacement in proportion to them.

The n-grams of a slice of texts are interned in an open-addressed table: a slot holds an
n-gram's bucket and count, found by hash and verified by its bytes. So the bucket of an
n-gram is computed once, and each occurrence only looks up its slot.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallkit.llm.tables import documents, written
from recallkit.llm.words import text_slices
from recallkit.operators.order import with_position

BUCKETS = 10_000
#: Gains and noise are kept in thousandths, as whole numbers, so that sums don't depend on their order.
UNIT = 1000

_SPACE = 32
#: Each byte as it counts in words: letters a-z for A-Z, digits and bytes of non-ASCII characters as they are, all others a space.
_FOLDED = np.full(256, _SPACE, np.uint8)
for _kept in (range(ord("0"), ord("9") + 1), range(ord("a"), ord("z") + 1), range(128, 256)):
    _FOLDED[list(_kept)] = list(_kept)
_FOLDED[ord("A") : ord("Z") + 1] = range(ord("a"), ord("z") + 1)


def packed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(all words, each followed by one space; the place of that space for each word; index of each row's first word, with the total last)."""
    padded = np.insert(_FOLDED[data], offsets[1:], _SPACE)
    word = padded != _SPACE
    after = np.r_[False, word[:-1]] & ~word
    rows = np.searchsorted(np.flatnonzero(after), offsets[1:] + np.arange(len(offsets) - 1), "right")
    packed = padded[word | after]
    return packed, np.flatnonzero(packed == _SPACE), np.r_[0, rows]


class GramTable:
    """The distinct byte strings among some occurrences. `slots` has each occurrence's slot;
    `buckets` and `counts` belong to slots."""

    def __init__(self, grams: list[bytes], buckets: int):
        texts = np.empty(len(grams), object)
        texts[:] = grams
        keys = np.fromiter(map(xxhash.xxh64_intdigest, grams), np.uint64, len(grams))
        size = 1 << max(4, (2 * len(grams)).bit_length())
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)
        owners = np.full(size, -1)
        left = np.arange(len(grams))
        while len(left):
            at = self.slots[left]
            free = owners[at] < 0
            owners[at[free]] = left[free]  # of several new strings one gets the slot, the others go on
            left = left[texts[owners[at]] != texts[left]]
            self.slots[left] = (self.slots[left] + 1) & (size - 1)
        self.counts = np.bincount(self.slots, minlength=size)
        self.buckets = np.zeros(size, np.int64)
        used = np.flatnonzero(owners >= 0)
        self.buckets[used] = [zlib.crc32(gram) % buckets for gram in texts[owners[used]]]


def gram_tables(column: pa.Array, widths: range, buckets: int) -> Iterator[tuple[int, np.ndarray, list[tuple[GramTable, np.ndarray]]]]:
    """(first row, words of each row, for each width the table of its n-grams and the index
    of each row's first one) for slices of a text column."""
    for first, data, offsets in text_slices(column):
        packed, ends, rows = packed_words(data, offsets)
        starts, raw, found = np.r_[0, ends[:-1] + 1][: len(ends)], packed.tobytes(), []
        for width in widths:
            begin = np.arange(len(ends))
            begin = begin[begin + width <= np.repeat(rows[1:], np.diff(rows))]
            if width == 1:
                grams = raw.split(b" ")[:-1]
            else:
                grams = [raw[a:b] for a, b in zip(starts[begin].tolist(), ends[begin + width - 1].tolist())]
            found.append((GramTable(grams, buckets), np.searchsorted(begin, rows)))
        yield first, np.diff(rows), found


def _count(widths: range, buckets: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, found in gram_tables(batch.column(0), widths, buckets):
                for table, _ in found:
                    np.add.at(total, table.buckets, table.counts)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    return run


def bucket_counts(texts: DataFrame, widths: range, buckets: int) -> np.ndarray:
    """How many n-grams of all `texts` fall into each bucket. Tasks send one number for each bucket."""
    counts = texts.select("text").mapInArrow(_count(widths, buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for bucket, n in counts.collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The logarithm of how much likelier each bucket is in the target, in thousandths, with one count added to every bucket."""
    size, in_corpus, in_target = len(corpus), float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratios = ((float(target[k]) + 1) * in_corpus / ((float(corpus[k]) + 1) * in_target) for k in range(size))
    return np.array([math.floor(UNIT * math.log(r)) for r in ratios], np.int64)


def _weigh(widths: range, gains: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weights = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            for first, n_words, found in gram_tables(batch.column(1), widths, len(gains)):
                here = slice(first, first + len(n_words))
                words[here] = n_words
                for table, rows in found:
                    features[here] += np.diff(rows)
                    weights[here] += np.diff(np.r_[0, np.cumsum(gains[table.buckets][table.slots])][rows])
            yield pa.record_batch([batch.column(0), *map(pa.array, (words, features, weights))], ["doc_id", "n_words", "n_features", "weight"])

    return run


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, max_width: int = 1, buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n_features, weight, score, and rank, the
    place in the draw or null. Drawn are the highest scores, `percent` % of the rows that
    have at least `min_words` words; the smaller doc_id comes first at equal scores.

    Features are all runs of 1 to `max_width` words, repeats counted; `target` has a column
    text. A null text or one without words has no features and weighs 0. Rows with equal ids
    are documents of their own with the same noise. Rows without id are scored like an
    empty id, and come first at equal scores. Without a target all buckets count as equally
    likely there. Other columns are ignored.
    """
    widths = range(1, max_width + 1)
    gains = bucket_gains(bucket_counts(docs, widths, buckets), bucket_counts(target, widths, buckets))
    kinds = "doc_id long, n_words long, n_features long, weight long"
    weighed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_weigh(widths, gains), kinds)
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(F.lit(-float(UNIT)) * F.log(-F.log((draw + F.lit(0.5)) / F.lit(float(2**32)))))
    scored = written(weighed.withColumn("score", F.col("weight") + noise), "scored")

    enough = F.col("n_words") >= min_words
    wanted = scored.where(enough).count() * percent // 100
    placed = with_position(scored.where(enough), F.col("score").desc(), F.col("doc_id").asc(), F.col("n_features").asc(), name="rank")
    placed = placed.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return placed.select(columns).unionByName(scored.where(~enough).withColumn("rank", F.lit(None).cast("long")).select(columns))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words are distributed as in the benchmark."""
    return resampled(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
