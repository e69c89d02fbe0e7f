WITH s AS (
    SELECT 'usda_region' AS dimension, date1year, usda_region AS level FROM {event_table} e
    UNION ALL SELECT 'general_reason', date1year, general_reason FROM {event_table} e
    UNION ALL SELECT 'initial_firm_notification', date1year, initial_firm_notification FROM {event_table} e
    UNION ALL SELECT 'classification', date1year, classification FROM {event_table} e
    UNION ALL SELECT 'voluntary_mandated', date1year, voluntary_mandated FROM {event_table} e
), c AS (
    SELECT dimension, date1year, level, count(*) AS n FROM s
    WHERE date1year IS NOT NULL AND level IS NOT NULL GROUP BY ALL
)
SELECT dimension, date1year, level, n, 100.0 * n / sum(n) OVER (PARTITION BY dimension, date1year) AS share
FROM c
