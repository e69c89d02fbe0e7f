"""Groups of documents whose sets of word shingles are nearly equal.

An exact Jaccard join by T-occurrence search: documents are found that occur in
at least T of the inverted lists of a document's shingles.

1. Documents with equal sets become one node, so copies cost nothing later.
2. Two similar sets share a shingle among the few rarest of either, so only
   those are shuffled. Nodes that share one are compared by their profiles, which
   give an upper bound of the overlap. Those that may be similar, directly or over
   others, form a group of candidates.
3. Inside a group, each set is searched in the inverted lists of the others:
   short lists are merged, long ones are only probed (DivideSkip), and a link is
   kept if the exact overlap suffices. A large group is dealt out in blocks to
   many tasks, each of which returns at most a spanning forest of its links.
4. The connected components of the links give each document its group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallkit.llm.runs import key_runs
from recallkit.llm.tables import broadcast_if_small, documents, written
from recallkit.llm.words import mixed, shingle_sets
from recallkit.operators.components import connected_components

#: Shingles are counted by the first bits of their hash: a table of fixed size for any corpus.
COUNT_BITS = 18
#: A profile counts a set's shingles by the last bits of their hash. Two sets share no
#: more than the sum of the smaller counts.
PROFILE = 256
#: Entries of one list that are compared in one go; longer lists are dealt out in blocks.
LIST_BLOCK = 8192
#: Sets that one task compares with each other.
BLOCK = 1024
#: Relative cost of probing a long list against merging it, in the choice of the long lists.
PROBE_COST = 0.1


def _node(shingles: np.ndarray) -> int:
    """A number for a set of shingles."""
    return int(mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).astype(np.int64))


def _profile(shingles: np.ndarray) -> bytes:
    """PROFILE counts of a byte each; 255 stands for that many or more."""
    counts = np.bincount((shingles % np.uint64(PROFILE)).astype(np.int64), minlength=PROFILE)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _columns(rows: list[tuple], names_types: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * len(names_types)
    return pa.record_batch([pa.array(c, t) for c, (_, t) in zip(columns, names_types)], [n for n, _ in names_types])


def _measure(width: int):
    """Per document its set size and node; per task the number of shingles by first bits of the hash."""
    kinds = [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()), ("profile", pa.binary()), ("bucket", pa.int32()), ("n", pa.int64())]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            ids, rows = batch.column(0).to_pylist(), []
            for k, shingles in shingle_sets(batch.column(1), width):
                rows.append((ids[k], len(shingles), _node(shingles), _profile(shingles), None, None))
                np.add.at(counts, (shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64), 1)
            yield _columns(rows, kinds)
        used = np.flatnonzero(counts)
        for at in range(0, len(used), 50_000):
            part = used[at : at + 50_000]
            nothing = pa.nulls(len(part), pa.int64())
            yield pa.record_batch([nothing, nothing, nothing, pa.nulls(len(part), pa.binary()), pa.array(part, pa.int32()), pa.array(counts[part])], [n for n, _ in kinds])

    return run


def _rarest(width: int, percent: int, level: np.ndarray):
    """The shingles of which a set shares at least one with every similar set:
    the first n - ceil(percent n / 100) + 1 in the order of (frequency, hash)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles_out, nodes_out = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for _, shingles in shingle_sets(batch.column(0), width):
                if n := len(shingles):
                    order = np.argsort(level[(shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)], kind="stable")
                    first = shingles[order[: n + (-percent * n // 100) + 1]]
                    shingles_out.append(first.view(np.int64))
                    nodes_out.append(np.full(len(first), _node(shingles)))
            yield pa.record_batch([pa.array(np.concatenate(shingles_out)), pa.array(np.concatenate(nodes_out))], ["shingle", "node"])

    return run


def _may_be_similar(percent: int):
    """Links between nodes that stand in the same list, as far as their sizes and
    profiles allow; of links that close a circle, none is needed. Rows come in order of the list."""

    def links(lists: np.ndarray, nodes: np.ndarray, sizes: np.ndarray, profiles: np.ndarray) -> Iterator[tuple[int, int]]:
        names, own = np.unique(nodes, return_inverse=True)
        root = np.arange(len(names))
        rows, ahead = np.arange(len(lists)), 0
        while len(rows):
            ahead += 1
            rows = rows[rows + ahead < len(lists)]
            rows = rows[lists[rows] == lists[rows + ahead]]
            apart = rows[root[own[rows]] != root[own[rows + ahead]]]
            n, m = sizes[apart], sizes[apart + ahead]
            apart = apart[100 * np.minimum(n, m) >= percent * np.maximum(n, m)]
            for some in np.array_split(apart, len(apart) // 10_000 + 1):
                a, b = profiles[some], profiles[some + ahead]
                most = np.minimum(a, b).sum(axis=1, dtype=np.int64)
                open_end = ((a == 255) & (b == 255)).any(axis=1)
                close = open_end | ((100 + percent) * most >= percent * (sizes[some] + sizes[some + ahead]))
                for x, y in zip(own[some[close]], own[some[close] + ahead]):
                    while root[x] != x:
                        x = root[x]
                    while root[y] != y:
                        y = root[y]
                    if x != y:
                        root[max(x, y)] = min(x, y)
                        yield int(names[x]), int(names[y])
            while (root != root[root]).any():
                root = root[root]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            table = [x for x in (held, batch) if x is not None and x.num_rows]
            if not table:
                continue
            rows = pa.Table.from_batches(table).combine_chunks()
            lists = rows["shingle"].to_numpy()
            cut = len(lists) if batch is None else int(np.searchsorted(lists, lists[-1]))  # the last list may go on
            held = rows.slice(cut).to_batches()[0] if cut < len(lists) else None
            part = rows.slice(0, cut)
            profiles = np.frombuffer(b"".join(part["profile"].to_pylist()), np.uint8).reshape(-1, PROFILE)
            found = list(links(lists[:cut], part["node"].to_numpy(), part["n_shingles"].to_numpy(), profiles))
            yield _columns(found, [("a", pa.int64()), ("b", pa.int64())])

    return run


def _in_blocks(entries: DataFrame) -> DataFrame:
    """`entries` (shingle, node, ...) with each list longer than LIST_BLOCK replaced by
    shorter ones, one for every two of its blocks, so that any two nodes still meet."""
    blocks = entries.groupBy("shingle").agg(F.ceil(F.count("*") / LIST_BLOCK).alias("blocks")).where("blocks > 1")
    entries = entries.join(broadcast_if_small(written(blocks, "long-lists")), "shingle", "left")
    others = F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1).cast("long")) - 1)
    entries = entries.withColumn("own", F.pmod(F.xxhash64("node"), "blocks")).withColumn("other", F.explode(others))
    two = F.xxhash64("shingle", F.least("own", "other"), F.greatest("own", "other"))
    return entries.withColumn("shingle", F.when(F.col("blocks").isNull(), F.col("shingle")).otherwise(two)).drop("blocks", "own", "other")


def _deal(width: int):
    """The sets of candidate nodes, sent to every cell in which their block meets another."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [("label", pa.int64()), ("row", pa.int32()), ("col", pa.int32()), ("block", pa.int32()), ("node", pa.int64()), ("shingles", pa.binary())]
        for batch in batches:
            nodes, labels, blocks = (batch.column(c).to_pylist() for c in ("node", "label", "blocks"))
            rows = []
            for k, shingles in shingle_sets(batch.column(0), width):
                if _node(shingles) == nodes[k]:  # otherwise another text under the same id
                    own = int(mixed(np.array([nodes[k]]).view(np.uint64))[0] % np.uint64(blocks[k]))
                    data = shingles.tobytes()
                    rows += [(labels[k], min(own, x), max(own, x), own, nodes[k], data) for x in range(blocks[k])]
                if len(rows) >= 2000:
                    yield _columns(rows, kinds)
                    rows = []
            yield _columns(rows, kinds)

    return run


class InvertedLists:
    """Inverted lists of some sets, to find those that share at least T elements with a query."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        values = np.concatenate(sets)
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(values, kind="stable")
        self.values, self.starts, inverse = np.unique(values[order], return_index=True, return_inverse=True)
        self.owners = owners[order]
        self.lengths = np.diff(np.r_[self.starts, len(values)])
        self.places = inverse * len(sets) + self.owners  # sorted: where a given set would stand in a given list

    def similar(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Numbers of the sets whose intersection with `query` is at least `percent` of the union."""
        at = np.minimum(np.searchsorted(self.values, query), len(self.values) - 1)
        lists = at[self.values[at] == query]
        least = -(-percent * len(query) // 100)
        if len(lists) < least:
            return lists[:0]
        lists = lists[np.argsort(self.lengths[lists], kind="stable")]
        n_long = min(least - 1, int(least / (PROBE_COST * np.log2(len(self.sizes) + 1) + 1)))
        short, long = lists[: len(lists) - n_long], lists[len(lists) - n_long :]
        lengths = self.lengths[short]
        inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        counts = np.bincount(self.owners[np.repeat(self.starts[short], lengths) + inside], minlength=len(self.sizes))
        found = np.flatnonzero(counts >= least - n_long)
        if len(found) and n_long:
            wanted = long[:, None] * len(self.sizes) + found
            place = np.minimum(np.searchsorted(self.places, wanted), len(self.places) - 1)
            counts[found] += (self.places[place] == wanted).sum(axis=0)
        overlap = counts[found]
        return found[100 * overlap >= percent * (len(query) + self.sizes[found] - overlap)]


def links_within(nodes: list[int], sets: list[np.ndarray], left: list[int], right: list[int], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between the sets numbered `left` and `right`."""
    root = list(range(len(nodes)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    links = []
    index = InvertedLists([sets[k] for k in right])
    for a in left:
        for b in index.similar(sets[a], percent):
            x, y = find(a), find(right[b])
            if x != y:
                root[x] = y
                links.append((nodes[a], nodes[right[b]]))
    return links


def _search(percent: int):
    kinds = [("a", pa.int64()), ("b", pa.int64())]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = []
        for cell in key_runs(batches, ["label", "row", "col"]):
            first = {}  # copies of a document have the same node
            for k, node in enumerate(cell["node"].to_pylist()):
                first.setdefault(node, k)
            blocks = cell["block"].to_pylist()
            nodes = list(first)
            sets = [np.frombuffer(cell["shingles"][k].as_py(), np.uint64) for k in first.values()]
            row, col = cell["row"][0].as_py(), cell["col"][0].as_py()
            left = [k for k, at in enumerate(first.values()) if blocks[at] == row]
            right = [k for k, at in enumerate(first.values()) if blocks[at] == col]
            if left and right:
                links += links_within(nodes, sets, left, right, percent)
            if len(links) > 10_000:
                yield _columns(links, kinds)
                links = []
        yield _columns(links, kinds)

    return run


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of `docs`: doc_id, n_shingles and component_id, the smallest id
    that can be reached over pairs of documents whose sets of `width`-word
    shingles have an intersection of at least `percent` % of their union.

    A text with fewer words has one shingle, of all its words. A null text, or
    one without words, has none and is linked with nothing. Rows without an id
    have no component and link nothing. Rows that share an id are separate texts
    of one document. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    kinds = "doc_id long, n_shingles long, node long, profile binary, bucket int, n long"
    measured = written(docs.mapInArrow(_measure(width), kinds), "set-sizes")
    sized = measured.where("bucket is null").select("doc_id", "n_shingles", "node")
    counts = measured.where("bucket is not null").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    level = np.zeros(1 << COUNT_BITS, np.uint16)
    level[counts["bucket"].to_numpy(np.int64)] = 1000 * np.log2(1 + counts["n"].to_numpy(np.float64))

    known = docs.where("doc_id is not null")
    lists = written(known.select("text").mapInArrow(_rarest(width, percent, level), "shingle long, node long"), "lists")
    shared = lists.groupBy("shingle").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    entries = written(lists.join(shared.select("shingle"), "shingle").distinct(), "shared")
    profiles = measured.where("doc_id is not null and n_shingles > 0").groupBy("node").agg(F.first("n_shingles").alias("n_shingles"), F.first("profile").alias("profile"))
    entries = _in_blocks(entries).join(profiles, "node").repartition("shingle").sortWithinPartitions("shingle")
    candidates = connected_components(entries.select("shingle", "node", "n_shingles", "profile").mapInArrow(_may_be_similar(percent), "a long, b long"))

    blocks = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    one_each = sized.where("doc_id is not null and n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    members = written(candidates.join(blocks, "component").withColumnRenamed("component", "label").join(one_each, "node"), "candidates")
    sets = known.join(broadcast_if_small(members), "doc_id").select("text", "node", "label", "blocks")
    cells = sets.mapInArrow(_deal(width), "label long, row int, col int, block int, node long, shingles binary")
    cells = cells.repartition("label", "row", "col").sortWithinPartitions("label", "row", "col")
    linked = connected_components(cells.mapInArrow(_search(percent), "a long, b long"))

    grouped = one_each.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    named = grouped.join(smallest, "component").select("node", "smallest")
    own = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("smallest")).otherwise(F.col("doc_id"))
    return sized.join(named, "node", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of 4-word shingles and the group of
    documents that it reaches over links of 85 % similarity or more."""
    return similar_groups(documents(spark, folder), width=4, percent=85)


def drop_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one document, that with the smallest id, of each group of similar ones.

    Rows that share an id stay or go together: they go if each of their texts is
    similar to one with a smaller id. Rows without an id or without words stay.
    """
    groups = similar_groups(docs, width, percent).where("doc_id is not null")
    dropped = groups.groupBy("doc_id").agg(F.bool_and(F.col("component_id") < F.col("doc_id")).alias("all")).where("all").select("doc_id")
    return docs.join(broadcast_if_small(written(dropped, "dropped")), "doc_id", "left_anti")
