"""Removing runs of lines that occurred before, with a suffix array over line numbers.

Every line is replaced by a number for its wording, and every place in the corpus
stands for the lines from there to the end of its document. Prefix doubling sorts
these suffixes by their first line, then by two, four and more: the order by 2n
lines follows from the order by n lines at a place and n lines further on. Suffixes
that still agree are one interval of the suffix array, whose longest common prefix
has at least that many lines. The first member of an interval stays. What the others
share with it is removed if it is long enough: a single paragraph is, a short line isn't,
and goes only inside a longer run.

Places whose run occurs once drop out at once, so each pass is smaller than the last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recallkit.llm.tables import broadcast_if_small, documents, written

DOC = ["doc_id", "text_key"]
#: Bytes of the shortest run that is removed, about 35 English words or 65 Chinese characters.
RUN_BYTES = 200


def _first_order(lines: DataFrame) -> DataFrame:
    """(line, rank, first): each line that occurs more than once, the number of places
    before it in the order by one line, and its first place. Lines are in order of
    their hash: ranges of it are summed up first, then counted through in parallel."""
    counts = lines.groupBy("line").agg(F.count("*").alias("n"), F.min(F.struct(*DOC, "at")).alias("first")).where("n > 1")
    counts = written(counts.withColumn("range", F.shiftright("line", 48)), "lines")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # at most 65,536 rows
    ranges = counts.groupBy("range").agg(F.sum("n").alias("all")).select("range", F.coalesce(F.sum("all").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("range").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    rank = F.col("start") + F.coalesce(F.sum("n").over(within), F.lit(0))
    return counts.join(F.broadcast(ranges), "range").select("line", rank.alias("rank"), "first")


def repeated_runs(lines: DataFrame) -> DataFrame:
    """(doc_id, text_key, at, n_lines, kept_in) for each place of `lines` (doc_id, text_key,
    at, line) whose next lines occurred before. n_lines is the largest power of two
    for which they did; kept_in is the document where they first do."""
    order = _first_order(lines)
    suffixes = written(lines.join(order, "line").select(*DOC, "at", "rank", "first").distinct(), "suffixes")
    size, later = 1, []
    while not suffixes.isEmpty():
        copies = suffixes.where(F.struct(*DOC, "at") != F.col("first"))
        later.append(copies.select(*DOC, "at", F.lit(size).alias("n_lines"), F.col("first.doc_id").alias("kept_in")))
        ahead = Window.partitionBy(*DOC).orderBy("at").rangeBetween(size, size)
        pairs = written(suffixes.withColumn("next", F.first("rank").over(ahead)).where("next is not null").drop("first"), "pairs")
        groups = pairs.groupBy("rank", "next").agg(F.count("*").alias("n"), F.min(F.struct(*DOC, "at")).alias("first"))
        smaller = Window.partitionBy("rank").orderBy("next").rowsBetween(Window.unboundedPreceding, -1)
        groups = groups.withColumn("new", F.col("rank") + F.coalesce(F.sum("n").over(smaller), F.lit(0))).where("n > 1")
        suffixes = written(pairs.join(groups, ["rank", "next"]).select(*DOC, "at", F.col("new").alias("rank"), "first"), "suffixes")
        size *= 2
    if not later:
        return lines.select(*DOC, "at", F.lit(0).alias("n_lines"), F.col("doc_id").alias("kept_in")).where("false")
    runs = later[0]
    for more in later[1:]:
        runs = runs.unionByName(more)
    longest = F.max(F.struct("n_lines", "kept_in")).alias("longest")
    return runs.groupBy(*DOC, "at").agg(longest).select(*DOC, "at", "longest.*")


def _filled_lines(text: str) -> Column:
    """The lines of a text that aren't blank, without outer blanks, each with its number among all lines."""
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(F.btrim(line, F.lit(" \t\r\f\v")).alias("line"), i.alias("number")))
    return F.filter(lines, lambda x: x["line"] != "")


def remove_repeated_lines(docs: DataFrame, min_bytes: int = RUN_BYTES) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, the text without runs of lines of together at
    least `min_bytes` bytes that occurred before, and `removed`, the runs (first_line,
    last_line, kept_in) that were taken out, with line numbers from 0. Runs that share
    lines are one; kept_in is the document where its first lines stood together first.

    Lines are equal if they are so without outer blanks, tabs and returns; those without any
    other character are passed over, and go with a run that they stand in. Before means a smaller doc_id, then a smaller line
    number. A null text stays null. Rows without id stay as they are, and nothing is
    removed because of them. Equal rows are one document and stay equal. Other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    lines = docs.where("doc_id is not null").select(*DOC, F.posexplode(_filled_lines("text")).alias("at", "line"))
    lines = lines.select(*DOC, "at", F.xxhash64("line.line").alias("line"))  # numbered without gaps, so that blank lines end no run
    runs = repeated_runs(written(lines, "line-numbers"))

    # A longer run is covered by runs that overlap. Common lines that only stand side by side don't become one.
    until = F.max(F.col("at") + F.col("n_lines")).over(Window.partitionBy(*DOC).orderBy("at").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumn("opens", (until.isNull() | (F.col("at") >= until)).cast("int"))
    runs = runs.withColumn("run", F.sum("opens").over(Window.partitionBy(*DOC).orderBy("at")))
    runs = runs.groupBy(*DOC, "run").agg(
        F.min("at").alias("first_line"), (F.max(F.col("at") + F.col("n_lines")) - 1).alias("last_line"), F.min_by("kept_in", "at").alias("kept_in")
    )
    removed = runs.groupBy(*DOC).agg(F.array_sort(F.collect_list(F.struct("first_line", "last_line", "kept_in"))).alias("removed"))

    cut = docs.join(broadcast_if_small(written(removed, "removed")), DOC, "left")
    # Each array is bound once by an outer transform, not computed again for every run.
    place = lambda numbers, run, edge: numbers[run[edge]].alias(edge)
    size = lambda lines, run: F.aggregate(
        F.slice(lines, run["first_line"] + 1, run["last_line"] - run["first_line"] + 1), F.lit(0), lambda n, line: n + F.octet_length(line["line"])
    )
    original = lambda lines: F.transform(
        F.filter("removed", lambda run: size(lines, run) >= min_bytes),
        lambda run: F.struct(place(lines["number"], run, "first_line"), place(lines["number"], run, "last_line"), run["kept_in"].alias("kept_in")),
    )
    cut = cut.withColumn("removed", F.when(F.col("removed").isNotNull(), F.transform(F.array(_filled_lines("text")), original)[0]))
    between = lambda lines, runs: F.transform(
        F.sequence(F.lit(0), F.size(runs)),
        lambda k: F.slice(
            lines,
            (start := F.when(k > 0, F.get(runs, k - 1)["last_line"] + 1).otherwise(0)) + 1,
            F.coalesce(F.get(runs, k)["first_line"], F.size(lines)) - start,
        ),
    )
    bound = F.array(F.struct(F.split("text", "\n").alias("lines"), F.col("removed").alias("runs")))
    kept = F.array_join(F.flatten(F.transform(bound, lambda x: F.flatten(between(x["lines"], x["runs"])))), "\n")
    nothing = F.array().cast("array<struct<first_line:int,last_line:int,kept_in:long>>")
    return cut.select("doc_id", F.when(F.col("removed").isNull(), F.col("text")).otherwise(kept).alias("text"), F.coalesce("removed", nothing).alias("removed"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    return remove_repeated_lines(documents(spark, folder))
