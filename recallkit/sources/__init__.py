"""Sources and sinks: feed tables, raw JSON pages and persisted analysis tables."""
