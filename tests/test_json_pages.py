"""JSON page files and bodies: declared schema, positions, quarantine, drift."""

import json
from recallkit.sources.json_pages import (
    page_field_drift,
)


def test_fetch_times_are_session_timestamps(spark, data_dir):
    from recallkit.plans import events, feed_audit

    root = f"{data_dir}/sf0.001"
    audit_types = dict(feed_audit.page_fetch_audit(spark, root).dtypes)
    assert (audit_types["first_fetch"], audit_types["last_fetch"]) == ("timestamp", "timestamp")
    assert dict(events.unparseable_pages(spark, root).dtypes)["fetched_at"] == "timestamp"
