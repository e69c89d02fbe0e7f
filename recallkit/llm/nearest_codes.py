"""Exact nearest neighbours by Hamming distance among the binary codes of vectors.

Incremental multi-index hashing: a code is cut into segments, and an index leads
from each segment's value to the codes that have it. A search looks up its own
value in each segment, then all values one bit away, then two, and so on. A code not
found by radius r differs by at least r + 1 bits in each of the m segments, so
everything nearer than m (r + 1) is known. A search ends when that covers its k-th
neighbour.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import chain, combinations
from math import log2

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recallkit.llm.tables import written

BITS = 64
#: Codes that a task indexes at a time, and distinct queries that are searched at a time.
INDEXED_CODES = 1 << 20
QUERIES = 1 << 20
#: Tasks that search the first part of a large table.
FIRST_TASKS = 8
FOUND = "query long, dimensions int, vec_id long, distance int"


def _encode(seed: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = lru_cache(16)(lambda dimensions: np.random.default_rng(seed).normal(size=(dimensions, BITS)))
        for batch in batches:
            sizes = pc.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False)
            for dimensions in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == dimensions))
                flat = rows.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                side = flat.reshape(-1, dimensions) @ planes(dimensions) > 0
                codes = pa.array(np.packbits(side, axis=1).view(np.int64)[:, 0])
                yield pa.record_batch([rows.column(0), codes, pa.array(np.full(len(codes), dimensions, np.int32))], ["vec_id", "code", "dimensions"])

    return run


def binary_codes(vectors: DataFrame, seed: int = 5) -> DataFrame:
    """(vec_id, code, dimensions): on which side of 64 random planes each vector (vec_id,
    embedding) lies, and its length. Only codes of vectors of one length can be compared.
    Left out are rows without id, and vectors that are null, empty, or hold nulls or NaN."""
    usable = vectors.where("vec_id is not null and size(embedding) > 0 and not exists(embedding, x -> x is null or isnan(x))")
    usable = usable.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    return usable.mapInArrow(_encode(seed), "vec_id long, code long, dimensions int")


class CodeIndex:
    """Segment tables over some codes, each with its rows in order of their id."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray, wanted: int):
        order = np.lexsort((ids, codes))
        ids, codes = ids[order], codes[order]
        first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
        self.ids, self.first, self.codes = ids, first, codes[first]
        self.counts = np.minimum(np.diff(np.r_[first, len(codes)]), wanted)  # more rows of a code are never needed
        self.segments = max(4, round(BITS / max(4.0, log2(1 + len(self.codes)))))
        self.bounds = [BITS * s // self.segments for s in range(self.segments + 1)]
        self.tables = []
        for s in range(self.segments):
            values = self.segment(self.codes, s)
            by_value = np.argsort(values, kind="stable")
            width = self.bounds[s + 1] - self.bounds[s]
            self.tables.append((by_value, np.searchsorted(values[by_value], np.arange((1 << width) + 1))))

    def segment(self, codes: np.ndarray, s: int) -> np.ndarray:
        width = self.bounds[s + 1] - self.bounds[s]
        return ((codes >> np.uint64(self.bounds[s])) & np.uint64((1 << width) - 1)).astype(np.int64)

    def nearest(self, queries: np.ndarray, limits: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(number of the query, id, distance) of the rows nearest to each query: the
        first `wanted` by (distance, id), and maybe more, but none beyond the query's limit."""
        n = len(self.codes)
        pairs, active = np.zeros(0, np.int64), np.arange(len(queries))
        for radius in range(max(np.diff(self.bounds)) + 1):
            met = [pairs]
            for s, (by_value, starts) in enumerate(self.tables):
                flips = np.array([sum(1 << x for x in bits) for bits in combinations(range(self.bounds[s + 1] - self.bounds[s]), radius)], np.int64)
                probes = (self.segment(queries[active], s)[:, None] ^ flips).ravel()
                sizes = starts[probes + 1] - starts[probes]
                inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                met.append(np.repeat(np.repeat(active, len(flips)), sizes) * n + by_value[np.repeat(starts[probes], sizes) + inside])
            pairs = np.unique(np.concatenate(met))
            query, code = np.divmod(pairs, n)
            distance = np.bitwise_count(queries[query] ^ self.codes[code]).astype(np.int64)
            # A code not yet found differs by more than `radius` bits in every segment.
            known = distance < self.segments * (radius + 1)
            rows = np.bincount(query[known], weights=self.counts[code[known]], minlength=len(queries))
            active = np.flatnonzero((rows < wanted) & (limits >= self.segments * (radius + 1)))
            if not len(active):
                break
        near = distance <= limits[query]
        query, code, distance = query[near], code[near], distance[near]
        order = np.lexsort((self.ids[self.first[code]], distance, query))
        query, code, distance = query[order], code[order], distance[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        query, code, distance = (x[place < wanted] for x in (query, code, distance))
        sizes = self.counts[code]
        inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return np.repeat(query, sizes), self.ids[np.repeat(self.first[code], sizes) + inside], np.repeat(distance, sizes)


def _search(searches: pd.DataFrame, wanted: int):
    """The nearest rows of a task's codes for `searches` (query, dimensions, limit)."""
    queries, lengths, limits = (searches[c].to_numpy(t) for c, t in (("query", np.int64), ("dimensions", np.int32), ("limit", np.int64)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in chain(batches, [None]):
            if batch is not None and batch.num_rows:
                held.append(batch)
                n += batch.num_rows
            if held and (batch is None or n >= INDEXED_CODES):
                rows = pa.Table.from_batches(held)
                ids, codes, sizes = (rows[x].to_numpy() for x in ("vec_id", "code", "dimensions"))
                for dimensions in np.intersect1d(sizes, lengths):
                    own, searched, within = sizes == dimensions, queries[lengths == dimensions], limits[lengths == dimensions]
                    index = CodeIndex(ids[own], codes[own].view(np.uint64), wanted)
                    for at in range(0, len(searched), 32):
                        some = searched[at : at + 32]
                        query, near, distance = index.nearest(some.view(np.uint64), within[at : at + 32], wanted)
                        yield pa.record_batch(
                            [pa.array(some[query]), pa.array(np.full(len(query), dimensions, np.int32)), pa.array(near), pa.array(distance.astype(np.int32))],
                            ["query", "dimensions", "vec_id", "distance"],
                        )
                held, n = [], 0

    return run


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, distance): the `k` rows of `codes` nearest to each row
    of `queries` (both vec_id and code), the smaller id first at equal distance. If the
    tables have a column `dimensions`, only rows that agree in it are compared.

    Each task indexes its own codes and searches them for all queries, in blocks of a
    fixed number of queries; the best of all tasks are the result. In a large table, one part
    of a fixed size is searched first. Its k-th distances limit the search in the others,
    which then return few rows. A row isn't its own neighbour. If there are fewer than `k`
    others, all are returned. Rows that repeat an id with the same code count once.
    """
    wanted = k + 1  # the query itself may be among them
    codes, queries = (x if "dimensions" in x.columns else x.withColumn("dimensions", F.lit(0)) for x in (codes, queries))
    codes = written(codes.select("vec_id", "code", "dimensions").distinct(), "codes")
    searches = written(queries.select(F.col("code").alias("query"), "dimensions").distinct(), "searches")
    blocks = max(1, -(-searches.count() // QUERIES))
    parts = max(1, -(-codes.count() // INDEXED_CODES))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts))
    first = codes if parts == 1 else written(codes.where(part == 0).repartition(FIRST_TASKS), "first-codes")
    nearest = Window.partitionBy("query", "dimensions").orderBy("distance", "vec_id")
    found = []
    for block in range(blocks):
        some = searches.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).toPandas().assign(limit=BITS)
        found.append(first.mapInArrow(_search(some, wanted), FOUND))
        if parts > 1:
            found[-1] = written(found[-1], "first-found")
            last = found[-1].withColumn("n", F.row_number().over(nearest)).where(F.col("n") == wanted)
            limits = last.select("query", "dimensions", F.col("distance").alias("limit")).toPandas()
            some = some.drop(columns="limit").merge(limits, "left", ["query", "dimensions"]).fillna({"limit": BITS})
            found.append(codes.where(part > 0).mapInArrow(_search(some, wanted), FOUND))
    best = reduce(DataFrame.unionByName, found).withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= wanted).drop("n")
    pairs = queries.select(F.col("vec_id").alias("query_id"), F.col("code").alias("query"), "dimensions").distinct().join(best, ["query", "dimensions"])
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "vec_id"))
    return pairs.where("query_id <> vec_id").withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "distance")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest of all vectors for every vector whose id is divisible by 100."""
    codes = written(binary_codes(spark.read.parquet(f"{folder}/embeddings.parquet")), "codes")
    return nearest_codes(codes, codes.where("vec_id % 100 = 0"))
