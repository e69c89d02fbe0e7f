"""A quality classifier that learns from labels of whole documents which passages matter.

Attention-based multiple-instance learning: a document is a bag of passages. Each
passage is encoded from its wording statistics, a gated attention layer weighs the
passages of a document, and the weighted sum of their codes gives the score. All
weights are learned together from document labels; passages have none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallkit.llm.tables import documents
from recallkit.llm.words import text_slices, word_hashes

#: Words of a passage; the last one of a text is shorter.
PASSAGE_WORDS = 64
#: Labelled documents to learn from: a fixed number, however large the corpus is.
TRAINING_DOCUMENTS = 4000
THRESHOLD = 0.7

#: Bytes are counted by these kinds.
_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?'\"()-", b"|", b"#$%&*+/<=>@[\\]^_`{}~", b"\n", bytes(range(128, 256))]
_KIND = np.full(256, len(_KINDS), np.uint8)
for _k, _members in enumerate(_KINDS):
    _KIND[list(_members)] = _k
_WIDTH = len(_KINDS) + 1
N_FEATURES = _WIDTH + 9


def passage_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(features of each passage, index of each row's first passage) for texts given
    by their UTF-8 bytes and offsets. A text without words has one passage of zeros."""
    words, starts, rows = word_hashes(data, offsets)
    n_rows, count = len(offsets) - 1, np.diff(rows)
    passages = np.maximum(1, -(-count // PASSAGE_WORDS))
    first = np.r_[0, np.cumsum(passages)]
    out = np.zeros((first[-1], N_FEATURES), np.float32)
    if not len(words):
        return out, first
    row = np.repeat(np.arange(n_rows), count)
    place = np.arange(len(words)) - rows[row]
    passage = first[row] + place // PASSAGE_WORDS
    n = np.maximum(np.bincount(passage, minlength=first[-1]), 1)

    def share(marks: np.ndarray) -> np.ndarray:
        return np.bincount(passage, weights=marks, minlength=first[-1]) / n

    # Bytes belong to the word that they follow.
    ends = np.r_[starts[1:], len(data)]
    ends = np.where(np.r_[row[1:] != row[:-1], True], offsets[row + 1], ends)
    heads = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
    begin, stop = starts[heads], ends[np.r_[heads[1:] - 1, len(words) - 1]]
    marks = np.zeros(len(data) + 1, np.int32)
    np.add.at(marks, begin, passage[heads] + 1)
    np.add.at(marks, stop, -(passage[heads] + 1))
    of = np.cumsum(marks[:-1])  # passage of each byte, plus 1
    kinds = np.bincount(of * _WIDTH + _KIND[data], minlength=(first[-1] + 1) * _WIDTH).reshape(-1, _WIDTH)[1:]
    out[:, :_WIDTH] = kinds / np.maximum(kinds.sum(axis=1, keepdims=True), 1)

    length = np.minimum(ends - starts, 60)
    for k, back in enumerate((1, 2, 3)):  # the same word as 1, 2 or 3 words before
        same = np.zeros(len(words))
        same[back:] = (words[back:] == words[:-back]) & (place[back:] >= back)
        out[:, _WIDTH + k] = share(same)
    order = np.lexsort((words, passage))
    new = np.ones(len(words), bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (passage[order][1:] != passage[order][:-1])
    out[:, _WIDTH + 3] = np.bincount(passage[order], weights=new, minlength=first[-1]) / n
    mean = share(length)
    out[:, _WIDTH + 4] = mean / 10
    out[:, _WIDTH + 5] = np.sqrt(np.maximum(share(length.astype(float) ** 2) - mean**2, 0)) / 10
    out[:, _WIDTH + 6] = share(length == 2)
    out[:, _WIDTH + 7] = np.log2(n) / 6
    out[:, _WIDTH + 8] = np.repeat(np.log2(1 + count) / 10, passages)
    return out, first


class AttentionModel:
    """code = tanh(x A); weight ~ exp((tanh(code V) * sigmoid(code U)) w); score = sigmoid(sum(weight code) c)."""

    def __init__(self, inputs: int, codes: int = 24, gates: int = 12, seed: int = 1):
        rng = np.random.default_rng(seed)
        shapes = {"A": (inputs + 1, codes), "V": (codes, gates), "U": (codes, gates), "w": (gates,), "c": (codes + 1,)}
        self.weights = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) for k, s in shapes.items()}
        self.mean, self.scale, self.prior = np.zeros(inputs), np.ones(inputs), None

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        p, bag = self.weights, np.repeat(np.arange(len(first) - 1), np.diff(first))
        x = np.c_[np.clip((x - self.mean) / self.scale, -8, 8), np.ones(len(x))]
        code = np.tanh(x @ p["A"])
        t, s = np.tanh(code @ p["V"]), 1 / (1 + np.exp(-code @ p["U"]))
        raw = (t * s) @ p["w"]
        raw = np.exp(raw - np.maximum.reduceat(raw, first[:-1])[bag])
        weight = raw / np.add.reduceat(raw, first[:-1])[bag]
        pooled = np.add.reduceat(weight[:, None] * code, first[:-1])
        score = 1 / (1 + np.exp(-np.clip(pooled @ p["c"][:-1] + p["c"][-1], -30, 30)))
        return {"x": x, "bag": bag, "code": code, "t": t, "s": s, "weight": weight, "pooled": pooled, "score": score}

    def score(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Chance of label 1 of each bag; `first` is the index of each bag's first row in `x`, with the total last."""
        if self.prior is not None:
            return np.full(len(first) - 1, self.prior)
        return self._forward(x, first)["score"]

    def fit(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 400, rate: float = 0.02, decay: float = 1e-4) -> AttentionModel:
        """Learns by gradient descent (Adam) on the log loss. With labels of one kind
        only, or none, every score is the share of label 1, or 0.5."""
        if len(labels) == 0 or labels.min() == labels.max():
            self.prior = float(labels.mean()) if len(labels) else 0.5
            return self
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        p = self.weights
        first_moment, second_moment = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            f = self._forward(x, first)
            error = (f["score"] - labels) / len(labels)
            by_row = error[f["bag"]]
            to_pooled = by_row[:, None] * p["c"][:-1]
            along = (to_pooled * f["code"]).sum(axis=1)
            mean_along = np.add.reduceat(f["weight"] * along, first[:-1])[f["bag"]]
            to_raw = f["weight"] * (along - mean_along)
            to_gate = to_raw[:, None] * p["w"]
            to_t, to_s = to_gate * f["s"] * (1 - f["t"] ** 2), to_gate * f["t"] * f["s"] * (1 - f["s"])
            to_code = f["weight"][:, None] * to_pooled + to_t @ p["V"].T + to_s @ p["U"].T
            gradient = {
                "A": f["x"].T @ (to_code * (1 - f["code"] ** 2)),
                "V": f["code"].T @ to_t,
                "U": f["code"].T @ to_s,
                "w": (f["t"] * f["s"]).T @ to_raw,
                "c": np.r_[error @ f["pooled"], error.sum()],
            }
            for k, g in gradient.items():
                g = g + decay * p[k]
                first_moment[k] = 0.9 * first_moment[k] + 0.1 * g
                second_moment[k] = 0.999 * second_moment[k] + 0.001 * g * g
                p[k] = p[k] - rate * (first_moment[k] / (1 - 0.9**step)) / (np.sqrt(second_moment[k] / (1 - 0.999**step)) + 1e-8)
        return self


def _bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(label, features) of labelled texts."""
    for batch in batches:
        labels, rows, out = batch.column(1).to_pylist(), [], []
        for at, data, offsets in text_slices(batch.column(0)):
            x, first = passage_features(data, offsets)
            for k in range(len(offsets) - 1):
                rows.append(labels[at + k])
                out.append(x[first[k] : first[k + 1]].tobytes())
        yield pa.record_batch([pa.array(rows, pa.int32()), pa.array(out, pa.binary())], ["label", "bag"])


def _score(model: AttentionModel, name: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for _, data, offsets in text_slices(batch.column("text")):
                scores.append(model.score(*passage_features(data, offsets)))
            columns = [batch.column(k) for k in range(batch.num_columns)]
            yield pa.record_batch([*columns, pa.array(np.concatenate(scores))], [*batch.schema.names, name])

    return run


def held_out():
    """Whether a document is kept from learning: a quarter, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> AttentionModel:
    """A model from up to `max_documents` labelled documents that aren't held out,
    chosen by a hash of their id. `labels` has doc_id and quality (0 or 1); rows
    without either are left out, and of several labels of a document the lowest counts."""
    known = labels.where("quality in (0, 1) and doc_id is not null").where(~held_out())
    known = known.groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
    rows = texts.mapInArrow(_bags, "label int, bag binary").toArrow()
    order = sorted(zip(rows["label"].to_pylist(), rows["bag"].to_pylist()))  # the same model whatever the order of tasks
    bags = [np.frombuffer(b, np.float32).reshape(-1, N_FEATURES) for _, b in order]
    first = np.r_[0, np.cumsum([len(b) for b in bags])].astype(int)
    x = np.concatenate(bags).astype(np.float64) if bags else np.zeros((0, N_FEATURES))
    return AttentionModel(N_FEATURES).fit(x, first, np.array([label for label, _ in order], float))


def with_score(docs: DataFrame, model: AttentionModel, name: str = "score") -> DataFrame:
    """`docs` with a score from 0 to 1 for each text in the column `name`, which replaces
    one of that name. A null text counts as an empty one."""
    docs = docs.drop(name)
    return docs.mapInArrow(_score(model, name), docs.withColumn(name, F.lit(0.0)).schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, whether it was held out from learning, and
    the prediction: 1 for a score of 0.7 or more."""
    docs = documents(spark, folder).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = with_score(docs, train(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """`docs` without those that score below the threshold. Columns of any name pass through unchanged."""
    name = "score"
    while name in map(str.lower, docs.columns):
        name = f"_{name}"
    return with_score(docs, train(docs, labels), name).where(F.col(name) >= threshold).drop(name)
