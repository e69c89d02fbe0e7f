"""Mixing sources to target weights under a token budget.

The budget runs down a tree, such as domain, language, source. Each node gives its
children shares in proportion to their weights. A child with too little text gets
all it has, and its siblings share the rest; only what a whole branch can't fill
goes to the branches beside it. A leaf then takes whole epochs of its documents
and, for the remainder, the first documents of one more epoch in seeded order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recallkit.llm.tables import broadcast_if_small, documents, written

#: Ranges of the order of an epoch whose tokens are summed up before single documents are looked at.
RANGES = 4096

#: Sources that hold crawled pages; the others are edited collections.
CRAWLS = ["src0"]
#: Weight of each node, by its path from the top. Nodes without an entry weigh 1.
CORPUS_WEIGHTS = {("crawled",): 1.0, ("edited",): 3.0, ("crawled", "en"): 2.0, ("edited", "en"): 2.0}


def _hash(seed: int, epoch: Column) -> Column:
    return F.xxhash64(F.lit(seed), epoch.cast("int"), F.col("doc_id"))


def _share_out(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Splits the `budget` of each parent over its nodes (weight, capacity): everyone
    gets weight x level, or the capacity if that is less, with one level for all siblings."""
    fullness = F.col("capacity") / F.col("weight")
    siblings = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    order = siblings.orderBy(fullness, "name")
    before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everyone = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    nodes = nodes.withColumn("_level", (F.col("budget") - before) / weight_left)
    level = F.first(F.when(fullness > F.col("_level"), F.col("_level")), ignorenulls=True).over(everyone)
    return nodes.withColumn("_level", level).withColumn(
        "budget", F.when(F.col("_level").isNull() | (fullness <= F.col("_level")), F.col("capacity")).otherwise(F.col("weight") * F.col("_level"))
    )


def _weight(levels: list[str], weights: dict[tuple, float]) -> Column:
    """The weight of the node whose path is in the columns `levels`."""
    found = F.lit(1.0)
    for path, weight in weights.items():
        if len(path) == len(levels):
            here = F.lit(True)
            for column, name in zip(levels, path):
                here = here & (F.col(column) == name)
            found = F.when(here, F.lit(float(weight))).otherwise(found)
    return found


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[tuple, float], budget: Column, max_epochs: int) -> DataFrame:
    """`leaves` (the columns `levels`, tokens) with the tokens that each is to give."""
    nodes = leaves.withColumn("_capacity", F.col("tokens") * F.lit(float(max_epochs)))
    total = leaves.agg(F.sum("tokens").alias("_tokens")).select(budget.cast("double").alias("budget"))
    given = total
    for depth in range(1, len(levels) + 1):
        path, parents = levels[:depth], levels[: depth - 1]
        children = nodes.groupBy(*path).agg(F.sum("_capacity").alias("capacity"))
        children = children.join(given, parents) if parents else children.join(F.broadcast(given))  # one row
        children = children.withColumn("weight", _weight(path, weights)).withColumn("name", F.col(path[-1]))
        given = _share_out(children, parents).select(*path, "budget")
    return leaves.join(given, levels)


def epoch_cutoffs(
    docs: DataFrame, levels: list[str], weights: dict[tuple, float], budget_share: float, max_epochs: int = 1, seed: int = 0
) -> DataFrame:
    """How much each leaf gives: (levels, epochs, cutoff). A document is taken once for
    each whole epoch and once more if its place in the next one is at most the cutoff.

    `docs` has doc_id, tokens and the columns `levels`, without nulls. The tokens of
    the last epoch stay within the leaf's budget.
    """
    docs = written(docs.select("doc_id", "tokens", *levels), "tokens")
    leaves = docs.groupBy(*levels).agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    budgets = leaf_budgets(written(leaves, "leaves"), levels, weights, F.col("_tokens") * F.lit(budget_share), max_epochs)
    whole = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    budgets = budgets.select(*levels, whole.cast("int").alias("epochs"), (F.col("budget") - whole * F.col("tokens")).alias("rest"))
    budgets = written(budgets, "budgets")

    placed = docs.join(broadcast_if_small(budgets), levels).withColumn("place", _hash(seed, F.col("epochs")))
    placed = placed.withColumn("range", F.shiftright("place", 64 - (RANGES.bit_length() - 1)))
    leaf = Window.partitionBy(*levels)
    sums = placed.groupBy(*levels, "range").agg(F.sum("tokens").alias("n"), F.max("place").alias("last"), F.first("rest").alias("rest"))
    sums = sums.withColumn("until", F.sum("n").over(leaf.orderBy("range")))
    sums = written(sums, "ranges")
    full = sums.where("until <= rest").groupBy(*levels).agg(F.max("last").alias("cutoff"))
    cut = sums.where("until > rest and until - n <= rest").withColumn("before", F.col("until") - F.col("n")).select(*levels, "range", "before")
    inside = placed.join(broadcast_if_small(cut), [*levels, "range"])
    inside = inside.withColumn("until", F.col("before") + F.sum("tokens").over(leaf.orderBy("place")))
    inside = inside.where("until <= rest").groupBy(*levels).agg(F.max("place").alias("cutoff"))
    cutoffs = full.unionByName(inside).groupBy(*levels).agg(F.max("cutoff").alias("cutoff"))
    return budgets.join(cutoffs, levels, "left").select(*levels, "epochs", "cutoff")


def taken(seed: int) -> Column:
    """How many times a document is taken, beside its leaf's `epochs` and `cutoff`."""
    return F.col("epochs") + F.coalesce((_hash(seed, F.col("epochs")) <= F.col("cutoff")).cast("int"), F.lit(0))


def with_tree(docs: DataFrame) -> DataFrame:
    """`docs` with the path of each row: _domain, _lang and _source. Nulls count as ''."""
    source = F.coalesce(F.col("source"), F.lit(""))
    domain = F.when(source.isin(CRAWLS), "crawled").otherwise("edited")
    return docs.withColumn("_domain", domain).withColumn("_lang", F.coalesce(F.col("lang"), F.lit(""))).withColumn("_source", source)


TREE = ["_domain", "_lang", "_source"]


def word_count() -> Column:
    """Words of the text, as its tokens; a null text has none."""
    return F.coalesce(F.regexp_count(F.col("text"), F.lit(r"\S+")), F.lit(0)).cast("long")


def mixed_corpus(spark: SparkSession, folder: str, budget_share: float = 1.0, max_epochs: int = 4, seed: int = 7) -> DataFrame:
    """The documents that make up the mixture, one row for each time that a document
    is taken: doc_id, domain, lang, source, tokens and epoch from 0. As many
    tokens as the corpus has are dealt out; a source repeats at most four times.

    Documents without words are never taken. Rows with equal ids stand at the same
    place and are taken together.
    """
    docs = with_tree(documents(spark, folder)).select("doc_id", *TREE, word_count().alias("tokens")).where("tokens > 0")
    docs = written(docs, "documents")
    cutoffs = written(epoch_cutoffs(docs, TREE, CORPUS_WEIGHTS, budget_share, max_epochs, seed), "cutoffs")
    times = docs.join(broadcast_if_small(cutoffs), TREE).withColumn("times", taken(seed)).where("times > 0")
    columns = [F.col(c).alias(c[1:]) for c in TREE]
    return times.select("doc_id", *columns, "tokens", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch"))


def sample_to_weights(docs: DataFrame, budget_share: float, weights: dict[tuple, float] = CORPUS_WEIGHTS, seed: int = 7) -> DataFrame:
    """`docs` cut down to a share of its tokens so that sources come nearer to their
    weights; no document is repeated. Documents without words are left out. Columns
    of any name pass through unchanged."""
    placed = with_tree(docs.select("doc_id", "text", "lang", "source", F.struct("*").alias("row")))
    narrow = placed.select("doc_id", *TREE, word_count().alias("tokens")).where("tokens > 0")
    cutoffs = written(epoch_cutoffs(narrow, TREE, weights, budget_share, 1, seed), "cutoffs")
    kept = placed.where(F.col("text").rlike(r"\S")).join(broadcast_if_small(cutoffs), TREE).where(taken(seed) > 0)
    return kept.select("row.*")
