WITH r AS (
    SELECT 'voluntary_mandated' AS factor, event_id, CAST(voluntary_mandated AS VARCHAR) AS level, days FROM {event_table} e
    UNION ALL SELECT 'usda_region' AS factor, event_id, CAST(usda_region AS VARCHAR) AS level, days FROM {event_table} e
    UNION ALL SELECT 'general_reason' AS factor, event_id, CAST(general_reason AS VARCHAR) AS level, days FROM {event_table} e
    UNION ALL SELECT 'initial_firm_notification' AS factor, event_id, CAST(initial_firm_notification AS VARCHAR) AS level, days FROM {event_table} e
    UNION ALL SELECT 'classification' AS factor, event_id, CAST(classification AS VARCHAR) AS level, days FROM {event_table} e
    UNION ALL SELECT 'date1year' AS factor, event_id, CAST(date1year AS VARCHAR) AS level, days FROM {event_table} e
),
g AS (
    SELECT factor, level, CAST(count(*) AS BIGINT) AS n, CAST(median(days) AS DOUBLE) AS median
    FROM r WHERE level IS NOT NULL AND days IS NOT NULL GROUP BY factor, level
)
SELECT factor, level, n, median,
       CAST(row_number() OVER (PARTITION BY factor ORDER BY median DESC, level) AS INTEGER) AS position
FROM g
