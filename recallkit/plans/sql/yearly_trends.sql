WITH s AS (
    SELECT 'usda_region' AS grouping, usda_region AS level, date1year FROM {event_table} e
    UNION ALL SELECT 'classification', classification, date1year FROM {event_table} e
    UNION ALL SELECT 'voluntary_mandated', voluntary_mandated, date1year FROM {event_table} e
), c AS (SELECT grouping, level, date1year, count(*) AS n FROM s GROUP BY ALL)
SELECT grouping, level, date1year, n,
       CAST(row_number() OVER (PARTITION BY grouping ORDER BY level NULLS FIRST, date1year NULLS FIRST) AS INTEGER) AS position
FROM c
