"""Column expressions: cleaning, parsing, formatting and rule-based categories.

Each function maps Columns to a Column built only from Spark's own expressions,
so it stays inside whole-stage code generation and needs no Python at run time.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from recallkit import presets

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: ColumnOrName) -> Column:
    """Right-trim blanks; an empty result becomes null (the missing value)."""
    trimmed = F.rtrim(_col(c))
    return F.when(trimmed != F.lit(""), trimmed)


def year_prefix(c: ColumnOrName) -> Column:
    """The first four characters of a raw yyyyMMdd date, as text."""
    return F.substring(_col(c), 1, 4)


def parse_date(c: ColumnOrName, fmt: str = "yyyyMMdd") -> Column:
    """Strictly parse an eight-digit yyyyMMdd string; anything else is null."""
    col = _col(c)
    return F.when(col.rlike("^[0-9]{8}$"), F.try_to_date(col, fmt))


def format_date(c: ColumnOrName) -> Column:
    """A date written like 05JAN2013: day, upper-case English month, year."""
    return F.upper(F.date_format(_col(c), "ddMMMyyyy"))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Signed whole days from start to end; null if either date is null."""
    return F.datediff(_col(end), _col(start)).cast("bigint")


def spelling_key(c: ColumnOrName) -> Column:
    """A name reduced for comparing spellings: lower case, runs of blanks made
    one blank, blanks at both ends removed."""
    return F.lower(F.trim(F.regexp_replace(_col(c), " {2,}", " ")))


def merged_spelling(c: ColumnOrName) -> Column:
    """A name without differences of case and white space; null if nothing is left."""
    name = F.trim(F.regexp_replace(F.lower(_col(c)), r"[ \t\r\n]+", " "))
    return F.when(name != "", name)


def proper_case(c: ColumnOrName, delimiters: str = presets.PROPER_CASE_DELIMITERS) -> Column:
    """Lower-case the text, then capitalise the first letter and every letter
    following one of `delimiters`. Unlike initcap, 'N/A' stays 'N/A'."""
    cls = "".join("\\t" if ch == "\t" else re.escape(ch) for ch in delimiters)
    pieces = F.split(F.lower(_col(c)), f"(?<=[{cls}])")
    capped = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.array_join(capped, "")


def map_region(
    c: ColumnOrName,
    groups: Sequence[tuple[str, Sequence[str]]] = presets.REGION_GROUPS,
    default: str = presets.REGION_DEFAULT,
) -> Column:
    """Exact-match a code to its group name; other present values get `default`,
    null stays null."""
    col = _col(c)
    expr = None
    for name, codes in groups:
        cond = col.isin(list(codes))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return F.when(col.isNotNull(), expr)


def classify_text(
    c: ColumnOrName,
    rules: Sequence[tuple[str, str]] = presets.REASON_RULES,
    default: str = presets.REASON_DEFAULT,
) -> Column:
    """Label text by the first case-insensitive regular expression found in it.

    One blank is appended before matching, so a pattern ending in whitespace
    matches at the end of the text. A dot also matches a line break. Null text stays null."""
    padded = F.concat(_col(c), F.lit(" "))
    expr = None
    for label, pattern in rules:
        cond = padded.rlike(f"(?is){pattern}")
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return F.when(_col(c).isNotNull(), expr)


def recode_values(c: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace exact values by their recodes; other values pass unchanged."""
    col = _col(c)
    expr = None
    for old, new in mapping.items():
        expr = F.when(col == F.lit(old), F.lit(new)) if expr is None else expr.when(col == F.lit(old), F.lit(new))
    return col if expr is None else expr.otherwise(col)


def count_missing(cols: Iterable[ColumnOrName]) -> Column:
    """How many of the columns are null in a row, as an int."""
    total = None
    for c in cols:
        term = _col(c).isNull().cast("int")
        total = term if total is None else total + term
    return F.lit(0) if total is None else total


def matches_any_like(c: ColumnOrName, patterns: Sequence[str]) -> Column:
    """True when the lower-cased text matches any of the LIKE patterns
    (patterns are written lower case; '%' is any run of characters)."""
    lowered = F.lower(_col(c))
    cond = None
    for p in patterns:
        term = lowered.like(p)
        cond = term if cond is None else cond | term
    return F.lit(False) if cond is None else cond


def format_decimal(c: ColumnOrName, places: int) -> Column:
    """A number rounded half up to `places` decimals and written without
    grouping, always with exactly that many decimals (19.50, 100.0)."""
    return F.round(_col(c).cast("decimal(38,10)"), places).cast(f"decimal(38,{places})").cast("string")
