WITH r AS (
    SELECT 'usda_region' AS factor, date1year, CAST(usda_region AS VARCHAR) AS level, days FROM {event_table} e
    UNION ALL SELECT 'general_reason' AS factor, date1year, CAST(general_reason AS VARCHAR) AS level, days FROM {event_table} e
    UNION ALL SELECT 'initial_firm_notification' AS factor, date1year, CAST(initial_firm_notification AS VARCHAR) AS level, days FROM {event_table} e
    UNION ALL SELECT 'classification' AS factor, date1year, CAST(classification AS VARCHAR) AS level, days FROM {event_table} e
    UNION ALL SELECT 'voluntary_mandated' AS factor, date1year, CAST(voluntary_mandated AS VARCHAR) AS level, days FROM {event_table} e
)
SELECT factor, date1year, level, CAST(count(*) AS BIGINT) AS n, CAST(count(days) AS BIGINT) AS n_days,
       CAST(median(days) AS DOUBLE) AS median_days
FROM r GROUP BY factor, date1year, level
