"""Expected-result SQL (DuckDB dialect): an independent statement of what each query returns.

Each query with an exactly stated result has a .sql file in
`recallkit/plans/sql/`, named after the query, written over the feed tables
as views under their own names. Shared steps live in files whose names start
with an underscore and are spliced in as subqueries through placeholders:

    {records}        the product records (recall_records)
    {selected}       records satisfying the feed query
    {complete}       selected records with every required field
    {event_table}    the one-row-per-event table
    {parsed_pages}   records of the parseable JSON page bodies
    {latest}         each product record as received last

A placeholder ending in `_all` uses the flattened records together with the
parsed pages as its records.
"""

from __future__ import annotations

import re
from importlib import resources

SQL_PACKAGE = "recallkit.plans.sql"
SHARED = {
    "selected": "_selected",
    "complete": "_complete",
    "event_table": "event_table",
    "parsed_pages": "_parsed_pages",
    "latest": "latest_product_records",
}
_PLACEHOLDER = re.compile(r"\{(records|selected|complete|event_table|parsed_pages|latest)(_all)?\}")


def _read(name: str) -> str:
    text = resources.files(SQL_PACKAGE).joinpath(f"{name}.sql").read_text()
    return text.strip().rstrip(";")


def query_names() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(SQL_PACKAGE).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_") and p.name != "event_table.sql"
    )


def _expand(text: str, records: str) -> str:
    def sub(m: re.Match) -> str:
        name, all_sources = m.group(1), m.group(2)
        recs = _expand("(" + _read("_all_records") + ")", "recall_records") if all_sources else records
        if name == "records":
            return recs
        return "(\n" + _expand(_read(SHARED[name]), recs) + "\n)"

    return _PLACEHOLDER.sub(sub, text)


def sql_for(name: str) -> str:
    """The complete SQL of one query with every shared step spliced in."""
    return _expand(_read(name), "recall_records")


def expected_sql() -> dict[str, str]:
    return {name: sql_for(name) for name in query_names()}
