"""Searches by one-bit codes against all exact inner products."""

import numpy as np
import pytest

from recallkit.llm import rotated_codes
from recallkit.llm.rotated_codes import code_index, nearest_by_product, similar_vectors


def expected(vectors, queries, k):
    out = {}
    for q in queries:
        others = [(-float((np.float64(v) * np.float64(vectors[q])).sum()), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q])]
        out[q] = [(i, -s) for s, i in sorted(others)[:k]]
    return out


def found_by(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def recall(found, want):
    return sum(len({i for i, _ in found.get(q, [])} & {i for i, _ in w}) for q, w in want.items()) / sum(map(len, want.values()))


@pytest.mark.parametrize("dimensions", [5, 64])
def test_neighbours_equal_brute_force(spark, dimensions, monkeypatch):
    monkeypatch.setattr(rotated_codes, "QUERY_BYTES", 4096)  # several blocks of queries
    monkeypatch.setattr(rotated_codes, "VECTORS_AT_ONCE", 100)
    monkeypatch.setattr(rotated_codes, "QUERIES_AT_ONCE", 7)
    rng = np.random.default_rng(6)
    vectors = {k: rng.normal(size=dimensions).astype(np.float32) * (1 + k % 3) for k in range(900)}
    vectors |= {k: vectors[17] for k in range(900, 1000)}  # copies tie, and the smaller id comes first
    table = spark.createDataFrame([(k, v.tolist(), 0) for k, v in vectors.items()], "vec_id long, embedding array<float>, code int").repartition(4)
    index = code_index(table)
    found, want = found_by(nearest_by_product(index, index.where("vec_id % 10 = 0"), 8)), expected(vectors, range(0, 1000, 10), 8)
    assert found.keys() == want.keys() and recall(found, want) > 0.99
    exact = [q for q in want if [i for i, _ in found[q]] == [i for i, _ in want[q]]]
    assert len(exact) >= 0.95 * len(want)
    assert all(s == pytest.approx(t, rel=1e-12) for q in exact for (_, s), (_, t) in zip(found[q], want[q]))


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [0.0, 0.0]), (4, None), (5, []), (6, [nan, 1.0]), (7, [None, 1.0]), (8, [1.0, -inf])]
    rows += [(9, [1.0, 2.0, 3.0]), (None, [1.0, 1.0]), (10, [-1.0, 0.0]), (11, [2.0]), (12, [3.0])]
    index = code_index(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = found_by(nearest_by_product(index, index, 5))
    assert found == {1: [(2, 0.5), (10, -1.0)], 2: [(1, 0.5), (10, -0.5)], 10: [(2, -0.5), (1, -1.0)], 11: [(12, 6.0)], 12: [(11, 6.0)]}


def test_empty_table(spark):
    index = code_index(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert nearest_by_product(index, index).isEmpty()


def test_recall_on_the_embeddings(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    vectors = {r.vec_id: np.array(r.embedding, np.float32) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    found = found_by(similar_vectors(spark, folder))
    assert recall(found, expected(vectors, [q for q in vectors if q % 20 == 0], 20)) > 0.99
