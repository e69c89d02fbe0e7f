SELECT usda_region, state, n,
       CAST(row_number() OVER (ORDER BY n DESC, usda_region NULLS FIRST, state NULLS FIRST) AS INTEGER) AS position
FROM (SELECT usda_region, state, count(*) AS n FROM {event_table} e GROUP BY ALL) c
