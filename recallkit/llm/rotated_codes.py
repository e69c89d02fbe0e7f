"""Approximate nearest neighbours by inner product, with one bit for each dimension.

All vectors are turned by the same random rotation, and a vector's code is the sign of
each turned component. Two numbers go with it: the vector's length, and how well the
code's direction agrees with the vector's own. From these the inner product with a query
is estimated, with an error that stays below a known bound in nearly all cases. Only
vectors whose estimate plus that bound reaches the k-th best product found so far are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recallkit.llm.tables import written

#: The error of an estimate is about normal. The bound is this many standard deviations,
#: so that about one neighbour in 700 is overlooked.
DEVIATIONS = 3.0
#: Bytes of query vectors that are searched at a time; these go to every task.
QUERY_BYTES = 32 * 1024 * 1024
#: Vectors and queries whose products are estimated at a time, and pairs that are compared exactly at a time.
VECTORS_AT_ONCE, QUERIES_AT_ONCE, PAIRS_AT_ONCE = 8192, 256, 65_536


@lru_cache(8)
def rotation(dimensions: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def rows_by_length(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, row numbers, matrix) of the vectors of each length in a list column without nulls."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    for dimensions in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == dimensions)
        yield dimensions, rows, column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _encode(seed: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimensions, rows, vectors in rows_by_length(batch.column(1)):
                lengths = np.linalg.norm(vectors.astype(np.float64), axis=1)
                turned = vectors / lengths[:, None] @ rotation(dimensions, seed)
                codes = np.packbits(turned > 0, axis=1)
                agreement = np.abs(turned).sum(axis=1) / np.sqrt(dimensions)
                own = batch.take(pa.array(rows))
                code = pa.FixedSizeBinaryArray.from_buffers(pa.binary(codes.shape[1]), len(rows), [None, pa.py_buffer(codes.tobytes())])
                yield pa.record_batch(
                    [own.column(0), own.column(1), code.cast(pa.binary()), pa.array(lengths), pa.array(agreement)],
                    ["vec_id", "embedding", "code", "length", "agreement"],
                )

    return run


def code_index(vectors: DataFrame, seed: int = 13) -> DataFrame:
    """(vec_id, embedding, code, length, agreement): the vectors (vec_id, embedding) with
    their codes, as a written table. Left out are rows without id, and vectors that are null,
    empty, zero, or hold nulls, NaN or infinity. Of several vectors with one id the smallest counts."""
    usable = vectors.where("vec_id is not null and size(embedding) > 0")
    usable = usable.where("not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity')) and exists(embedding, x -> x <> 0)")
    one = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))
    kind = one.schema["embedding"].dataType.simpleString()
    return written(one.mapInArrow(_encode(seed), f"vec_id long, embedding {kind}, code binary, length double, agreement double"), "vector-codes")


class Search:
    """The best `k` vectors found so far for some queries of one length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, seed: int):
        self.ids, self.vectors, self.k = ids, vectors.astype(np.float64), k
        self.turned = (self.vectors @ rotation(vectors.shape[1], seed)).astype(np.float32)
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.kth = np.full(len(ids), -np.inf)
        self.best = {at: (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)) for at in range(0, len(ids), QUERIES_AT_ONCE)}

    def products(self, vectors: np.ndarray, rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Inner products of pairs, each summed in the same order, so that equal vectors tie."""
        out = np.empty(len(rows))
        for a in range(0, len(rows), PAIRS_AT_ONCE):
            part = slice(a, a + PAIRS_AT_ONCE)
            out[part] = (vectors[rows[part]] * self.vectors[queries[part]]).sum(axis=1)
        return out

    def add(self, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, lengths: np.ndarray, agreement: np.ndarray) -> None:
        dimensions = vectors.shape[1]
        vectors = vectors.astype(np.float64)
        signs = np.unpackbits(codes, axis=1, count=dimensions).astype(np.float32) * 2 - 1
        scale = (lengths / (agreement * np.sqrt(dimensions))).astype(np.float32)[:, None]
        spread = np.sqrt(np.maximum(0, 1 - agreement**2) / max(1, dimensions - 1)) / agreement
        bound = (lengths * (DEVIATIONS * spread + 1e-5)).astype(np.float32)[:, None]  # and the rounding of the estimate
        for at, best in self.best.items():
            some = slice(at, at + QUERIES_AT_ONCE)
            estimate = signs @ self.turned[some].T * scale
            if len(ids) > self.k:
                # The exact products of those that look best give the k-th a first value.
                first = np.argpartition(estimate, -self.k - 1, axis=0)[-self.k - 1 :]
                queries = np.broadcast_to(np.arange(at, at + first.shape[1]), first.shape)
                exact = self.products(vectors, first.ravel(), queries.ravel()).reshape(first.shape)
                exact[ids[first] == self.ids[queries]] = -np.inf
                self.kth[some] = np.maximum(self.kth[some], np.sort(exact, axis=0)[-self.k])
            estimate += bound * self.lengths[some].astype(np.float32)
            rows, queries = np.nonzero(estimate >= self.kth[some])
            queries += at
            scores = self.products(vectors, rows, queries)
            keep = (scores >= self.kth[queries]) & (ids[rows] != self.ids[queries])
            query, score, near = (np.r_[a, b[keep]] for a, b in zip(best, (queries, scores, ids[rows])))
            order = np.lexsort((near, -score, query))
            query, score, near = query[order], score[order], near[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            last = place == self.k - 1
            self.kth[query[last]] = np.maximum(self.kth[query[last]], score[last])
            self.best[at] = tuple(x[place < self.k] for x in (query, score, near))


def _search(ids: np.ndarray, vectors: pa.Array, k: int, seed: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = {dimensions: Search(ids[rows], matrix, k, seed) for dimensions, rows, matrix in rows_by_length(vectors)}
        for batch in batches:
            for a in range(0, batch.num_rows, VECTORS_AT_ONCE):
                part = batch.slice(a, VECTORS_AT_ONCE)
                for dimensions, rows, matrix in rows_by_length(part.column("embedding")):
                    if dimensions in searches:
                        own = part.take(pa.array(rows))
                        codes = np.frombuffer(b"".join(own.column("code").to_pylist()), np.uint8).reshape(len(rows), -1)
                        searches[dimensions].add(own.column("vec_id").to_numpy(), matrix, codes, own.column("length").to_numpy(), own.column("agreement").to_numpy())
        for search in searches.values():
            for query, score, near in search.best.values():
                yield pa.record_batch([pa.array(search.ids[query]), pa.array(near), pa.array(score)], ["query_id", "vec_id", "score"])

    return run


def nearest_by_product(index: DataFrame, queries: DataFrame, k: int = 20, seed: int = 13) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of `queries` (vec_id, embedding) the `k`
    rows of `index` with the largest inner product, the smaller id first at equal products.

    Every task searches its own vectors for all queries and returns at most `k` for each. The
    queries are sent to the tasks in blocks of bounded size. A row isn't its own neighbour;
    only vectors of equal length are compared. If there are fewer than `k` others, all are
    returned. `index` comes from `code_index` with the same seed.
    """
    queries = written(queries.select("vec_id", "embedding"), "queries")
    size = queries.agg(F.sum(F.size("embedding") * F.lit(8))).first()[0] or 0
    blocks, found = max(1, -(-size // QUERY_BYTES)), []
    for block in range(blocks):
        some = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        ids, vectors = (pa.concat_arrays(some[c].chunks) if some[c].num_chunks else pa.array([], some[c].type) for c in some.column_names)
        found.append(index.mapInArrow(_search(ids.to_numpy(), vectors, k, seed), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty vectors with the largest inner product for every vector whose id is divisible by 20."""
    index = code_index(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return nearest_by_product(index, index.where("vec_id % 20 = 0"))
