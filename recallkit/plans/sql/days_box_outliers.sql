WITH r AS (
    SELECT 'voluntary_mandated' AS factor, event_id, CAST(voluntary_mandated AS VARCHAR) AS level, days FROM {event_table} e
    UNION ALL SELECT 'usda_region' AS factor, event_id, CAST(usda_region AS VARCHAR) AS level, days FROM {event_table} e
    UNION ALL SELECT 'general_reason' AS factor, event_id, CAST(general_reason AS VARCHAR) AS level, days FROM {event_table} e
    UNION ALL SELECT 'initial_firm_notification' AS factor, event_id, CAST(initial_firm_notification AS VARCHAR) AS level, days FROM {event_table} e
    UNION ALL SELECT 'classification' AS factor, event_id, CAST(classification AS VARCHAR) AS level, days FROM {event_table} e
    UNION ALL SELECT 'date1year' AS factor, event_id, CAST(date1year AS VARCHAR) AS level, days FROM {event_table} e
),
k AS (SELECT * FROM r WHERE days IS NOT NULL AND level IS NOT NULL),
g AS (SELECT factor, level, count(*) AS n, list_sort(list(days)) AS xs FROM k GROUP BY factor, level),
f AS (
    SELECT factor, level, CAST(CASE WHEN n = 0 THEN NULL WHEN 25 = 0 THEN xs[1] WHEN 25 = 100 THEN xs[n] WHEN (n * 25) % 100 <> 0 THEN xs[(n * 25) // 100 + 1] ELSE (xs[(n * 25) // 100] + xs[(n * 25) // 100 + 1]) / 2.0 END AS DOUBLE) AS q1, CAST(CASE WHEN n = 0 THEN NULL WHEN 75 = 0 THEN xs[1] WHEN 75 = 100 THEN xs[n] WHEN (n * 75) % 100 <> 0 THEN xs[(n * 75) // 100 + 1] ELSE (xs[(n * 75) // 100] + xs[(n * 75) // 100 + 1]) / 2.0 END AS DOUBLE) AS q3 FROM g
)
SELECT k.factor, k.level, k.event_id, k.days
FROM k JOIN f ON k.factor = f.factor AND k.level = f.level
WHERE k.days < f.q1 - 1.5 * (f.q3 - f.q1) OR k.days > f.q3 + 1.5 * (f.q3 - f.q1)
