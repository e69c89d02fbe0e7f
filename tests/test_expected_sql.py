"""Every query that has expected-result SQL returns the same rows as DuckDB
running that SQL over the same feed tables, on the clean and the odd test folders."""

import pytest

from recallkit.plans import analysis, current_records, episodes, events, feed_audit, incremental, record_history
from recallkit.plans.expected_sql import expected_sql
from recallkit.streaming import jobs as streaming_jobs

from compare import duck_connection, duck_rows, first_difference, normalize, spark_rows

# Query functions whose name differs from the query they implement.
RENAMED = {"select_window_records": events.select_records}
MODULES = [analysis, current_records, episodes, feed_audit, events, incremental, record_history, streaming_jobs]

# Doubles are compared after rounding to this many decimals.
PLACES = 6


def query_function(name):
    if name in RENAMED:
        return RENAMED[name]
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


EXPECTED = expected_sql()
FOLDERS = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_query_matches_expected_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    got_df = query_function(name)(spark, root)
    columns = got_df.columns
    con = duck_connection(root)
    want = normalize(duck_rows(con, EXPECTED[name], columns), PLACES)
    got = normalize(spark_rows(got_df, columns), PLACES)
    assert len(got) == len(want), f"{name}: {len(got)} rows, the SQL gives {len(want)}"
    assert got == want, f"{name}: first difference {first_difference(got, want)}"
