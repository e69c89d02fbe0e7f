"""Codebook: a profile of every column of a table, as one result table.

Each column falls in one branch by its type and number of distinct non-null
values:

- Date: n, and the range with the missing count.
- Numeric with at least `max_levels` distinct values: range, mean, missing.
- Numeric with fewer: count and percent per value.
- Text with at most `max_levels` distinct values: count and percent per value.
- Text with more: distinct and missing counts.

The work is two passes whatever the number of columns: one aggregate of the
typed columns (min, max, sum for ranges) and one level count over all
columns stacked as (variable, value) text. The level count is partially
aggregated before its shuffle, so a frequent value is reduced in place, and
is written once to the folder in spark.checkpoint.dir, so building the
codebook runs that shuffle when it is called and every branch reads the
written counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recallkit import presets
from recallkit.functions import format_date, format_decimal
from recallkit.session import scratch_path
from recallkit.sources.tables import read_table, write_table

OUTPUT_COLUMNS = ["position", "variable", "label", "kind", "n", "value", "percent", "summary"]

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_DATES = (T.DateType, T.TimestampType, T.TimestampNTZType)


def column_kind(field: T.StructField, date_rule: str = "type") -> str:
    """'Date', 'Numeric' or 'Character' for a field.

    With date_rule='label', a numeric column whose label contains 'date' (any
    case) also counts as a date, read as days from 1960-01-01."""
    dt = field.dataType
    if isinstance(dt, _DATES):
        return "Date"
    if isinstance(dt, _NUMERIC):
        label = field.metadata.get("label") or ""
        if date_rule == "label" and "date" in label.lower():
            return "Date"
        return "Numeric"
    return "Character"


def _day_number(field: T.StructField, kind: str) -> Column:
    """A date-kind column as its day number since 1970-01-01."""
    c = F.col(field.name)
    if isinstance(field.dataType, _DATES):
        return F.unix_date(c.cast("date")).cast("bigint")
    # A numeric 'date' counts days from 1960-01-01, which is day -3653 here.
    return (F.floor(c.cast("double")) - F.lit(3653)).cast("bigint")


def int_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative integers."""
    return ((a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("decimal(38,0)")


def percent_text(n: Column, total: Column) -> Column:
    """100 * n / total rounded half up to one decimal, written like 37.5."""
    tenths = int_div(F.lit(2000) * n + total, F.lit(2) * total)
    return F.when(total > 0, F.concat(int_div(tenths, F.lit(10)).cast("string"), F.lit("."), F.pmod(tenths, F.lit(10)).cast("string")))


def mean_text(total: Column, n: Column, integral: bool) -> Column:
    """The mean total / n rounded half up to two decimals, written like 19.50."""
    if integral:
        mag = F.abs(total)
        hundredths = int_div(F.lit(200) * mag + n, F.lit(2) * n)
        body = F.concat(
            int_div(hundredths, F.lit(100)).cast("string"),
            F.lit("."),
            F.lpad(F.pmod(hundredths, F.lit(100)).cast("string"), 2, "0"),
        )
        signed = F.when((total < 0) & (hundredths > 0), F.concat(F.lit("-"), body)).otherwise(body)
        return F.when(n > 0, signed)
    return F.when(n > 0, format_decimal(total.cast("double") / n, 2))


def codebook(
    df: DataFrame,
    max_levels: int = presets.CODEBOOK_MAX_LEVELS,
    date_rule: str = "type",
) -> DataFrame:
    """Profile every column of `df` in column name order.

    Output: position, variable, label, kind, n, value, percent, summary.
    Level rows carry the value as text (null for the null level) with its
    count and its percent of the non-null rows; the null level has a null
    percent. Text is taken as it is, so that an empty string is a value."""
    fields = sorted(df.schema.fields, key=lambda f: f.name)
    if not fields:
        raise ValueError("codebook needs at least one column")
    kinds = {f.name: column_kind(f, date_rule) for f in fields}
    position = {f.name: i + 1 for i, f in enumerate(fields)}
    labels = {f.name: f.metadata.get("label") for f in fields}

    # Pass 1: typed aggregates for range summaries, one row for all columns.
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in fields:
        c = F.col(f.name)
        aggs.append(F.count(c).alias(f"n__{f.name}"))
        if kinds[f.name] == "Date":
            day = _day_number(f, kinds[f.name])
            aggs += [F.min(day).alias(f"min__{f.name}"), F.max(day).alias(f"max__{f.name}")]
        elif kinds[f.name] == "Numeric":
            aggs += [
                F.min(c).cast("string").alias(f"min__{f.name}"),
                F.max(c).cast("string").alias(f"max__{f.name}"),
                # As decimals, since the sum of many large identifiers exceeds a bigint.
                F.sum(c.cast("decimal(20,0)" if isinstance(f.dataType, _INTEGRAL) else "double")).alias(f"sum__{f.name}"),
            ]
    typed = df.agg(*aggs)

    range_rows = []
    for f in fields:
        name = f.name
        kind = kinds[name]
        n = F.col(f"n__{name}").cast("bigint")
        m = F.col("_rows") - n
        if kind == "Date":
            lo = F.coalesce(format_date(F.date_from_unix_date(F.col(f"min__{name}").cast("int"))), F.lit("."))
            hi = F.coalesce(format_date(F.date_from_unix_date(F.col(f"max__{name}").cast("int"))), F.lit("."))
            summary = F.concat(lo, F.lit(" to "), hi, F.lit(" (Missing = "), m.cast("string"), F.lit(")"))
        elif kind == "Numeric":
            integral = isinstance(f.dataType, _INTEGRAL)
            summary = F.concat(
                F.coalesce(F.col(f"min__{name}"), F.lit(".")),
                F.lit(" - "),
                F.coalesce(F.col(f"max__{name}"), F.lit(".")),
                F.lit(" (Mean = "),
                F.coalesce(mean_text(F.col(f"sum__{name}"), n, integral), F.lit(".")),
                F.lit(", Missing = "),
                m.cast("string"),
                F.lit(")"),
            )
        else:
            continue
        range_rows.append(
            F.struct(F.lit(name).alias("variable"), n.alias("n"), F.lit("Range").alias("value"), summary.alias("summary"))
        )

    # Pass 2: level counts over every non-date column stacked as text.
    level_cols = [f for f in fields if kinds[f.name] != "Date"]
    levels = None
    if level_cols:
        # Long values are counted by their digest, so no long text is shuffled. What
        # comes back is one row per column.
        stacked = _stacked(df, [f.name for f in level_cols])
        digest = F.when(F.length("value") > 32, F.sha2("value", 256)).otherwise(F.col("value"))
        counts = stacked.groupBy("variable", digest.alias("value")).agg(F.count("*").alias("n"))
        per_var = counts.groupBy("variable").agg(
            F.count("value").cast("bigint").alias("distinct"),
            F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nonnull"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        )
        counts_path = scratch_path(df.sparkSession, "codebook-counts")
        write_table(per_var, counts_path)
        per_var = read_table(df.sparkSession, counts_path)
        few = [
            r.variable for r in per_var.collect() if r.distinct < max_levels or (r.distinct == max_levels and kinds[r.variable] != "Numeric")
        ]
        listed = _stacked(df, few).groupBy("variable", "value").agg(F.count("*").cast("bigint").alias("n"))
        levels = listed.join(F.broadcast(per_var), "variable", "inner")

    meta = F.create_map(
        *[x for f in fields for x in (F.lit(f.name), F.struct(F.lit(position[f.name]).alias("position"),
                                                             F.lit(labels[f.name]).cast("string").alias("label"),
                                                             F.lit(kinds[f.name]).alias("kind")))]
    )

    parts = []
    numeric_names = [f.name for f in fields if kinds[f.name] == "Numeric"]
    if range_rows:
        ranges = typed.select(F.explode(F.array(*range_rows)).alias("_r")).select("_r.*")
        ranges = ranges.select(
            "variable", "n", "value", F.lit(None).cast("string").alias("percent"), "summary"
        )
        if numeric_names and levels is not None:
            # A numeric column gets a range only with at least max_levels distinct values.
            many = per_var.where(F.col("distinct") >= max_levels).select("variable")
            dates = [f.name for f in fields if kinds[f.name] == "Date"]
            ranges = ranges.join(many.withColumn("_many", F.lit(True)), "variable", "left").where(
                F.col("variable").isin(dates) | F.col("_many").isNotNull()
            ).drop("_many")
        parts.append(ranges)
    if levels is not None:
        is_num = F.col("variable").isin(numeric_names) if numeric_names else F.lit(False)
        level_rows = levels.select(
            "variable",
            "n",
            "value",
            F.when(F.col("value").isNotNull(), percent_text(F.col("n"), F.col("nonnull"))).alias("percent"),
            F.lit(None).cast("string").alias("summary"),
        )
        id_rows = (
            per_var.where(~is_num & (F.col("distinct") > max_levels))
            .select(
                "variable",
                F.col("nonnull").alias("n"),
                F.lit("ID's").alias("value"),
                F.lit(None).cast("string").alias("percent"),
                F.concat(
                    F.lit("Unique values = "),
                    F.col("distinct").cast("string"),
                    F.lit(", Missing = "),
                    F.col("nulls").cast("string"),
                ).alias("summary"),
            )
        )
        parts += [level_rows, id_rows]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    info = meta[F.col("variable")]
    number = F.when(info["kind"] == "Numeric", F.col("value").try_cast("double"))
    out = out.orderBy(info["position"], F.col("value").isNotNull(), number.asc_nulls_first(), "value")
    return out.select(
        info["position"].cast("int").alias("position"),
        "variable",
        info["label"].alias("label"),
        info["kind"].alias("kind"),
        F.col("n").cast("bigint").alias("n"),
        "value",
        "percent",
        "summary",
    )


def _stacked(df: DataFrame, names: list[str]) -> DataFrame:
    """(variable, value) for each of the columns `names` of each row, as text."""
    if not names:
        return df.sparkSession.createDataFrame([], "variable string, value string")
    pairs = [F.struct(F.lit(name).alias("variable"), F.col(name).cast("string").alias("value")) for name in names]
    return df.select(F.inline(F.array(*pairs)))


def table_contents(df: DataFrame) -> DataFrame:
    """One row per column in name order: position, variable, Spark type name,
    kind, label and the table's row count."""
    fields = sorted(df.schema.fields, key=lambda f: f.name)
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("variable"),
                F.lit(f.dataType.simpleString()).alias("type"),
                F.lit(column_kind(f)).alias("kind"),
                F.lit(f.metadata.get("label")).cast("string").alias("label"),
            )
            for i, f in enumerate(fields)
        ]
    )
    counted = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return counted.select(F.inline(rows), "rows")
