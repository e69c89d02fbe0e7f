WITH r AS (
    SELECT 'voluntary_mandated' AS factor, event_id, CAST(voluntary_mandated AS VARCHAR) AS level, days FROM {event_table} e
    UNION ALL SELECT 'usda_region' AS factor, event_id, CAST(usda_region AS VARCHAR) AS level, days FROM {event_table} e
    UNION ALL SELECT 'general_reason' AS factor, event_id, CAST(general_reason AS VARCHAR) AS level, days FROM {event_table} e
    UNION ALL SELECT 'initial_firm_notification' AS factor, event_id, CAST(initial_firm_notification AS VARCHAR) AS level, days FROM {event_table} e
    UNION ALL SELECT 'classification' AS factor, event_id, CAST(classification AS VARCHAR) AS level, days FROM {event_table} e
    UNION ALL SELECT 'date1year' AS factor, event_id, CAST(date1year AS VARCHAR) AS level, days FROM {event_table} e
),
k AS (SELECT * FROM r WHERE days IS NOT NULL AND level IS NOT NULL),
g AS (
    SELECT factor, level, count(*) AS n, avg(days) AS mean, min(days) AS min, max(days) AS max,
           list_sort(list(days)) AS xs
    FROM k GROUP BY factor, level
),
qs AS (
    SELECT factor, level, n, mean, min, max,
           CAST(CASE WHEN n = 0 THEN NULL WHEN 25 = 0 THEN xs[1] WHEN 25 = 100 THEN xs[n] WHEN (n * 25) % 100 <> 0 THEN xs[(n * 25) // 100 + 1] ELSE (xs[(n * 25) // 100] + xs[(n * 25) // 100 + 1]) / 2.0 END AS DOUBLE) AS q1,
           CAST(CASE WHEN n = 0 THEN NULL WHEN 50 = 0 THEN xs[1] WHEN 50 = 100 THEN xs[n] WHEN (n * 50) % 100 <> 0 THEN xs[(n * 50) // 100 + 1] ELSE (xs[(n * 50) // 100] + xs[(n * 50) // 100 + 1]) / 2.0 END AS DOUBLE) AS median,
           CAST(CASE WHEN n = 0 THEN NULL WHEN 75 = 0 THEN xs[1] WHEN 75 = 100 THEN xs[n] WHEN (n * 75) % 100 <> 0 THEN xs[(n * 75) // 100 + 1] ELSE (xs[(n * 75) // 100] + xs[(n * 75) // 100 + 1]) / 2.0 END AS DOUBLE) AS q3
    FROM g
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM qs)
SELECT f.factor, f.level, CAST(f.n AS BIGINT) AS n, f.mean, CAST(f.min AS BIGINT) AS min, f.q1, f.median, f.q3,
       CAST(f.max AS BIGINT) AS max, f.lower_fence, f.upper_fence,
       CAST(min(k.days) FILTER (WHERE k.days >= f.lower_fence AND k.days <= f.upper_fence) AS BIGINT) AS lower_whisker,
       CAST(max(k.days) FILTER (WHERE k.days >= f.lower_fence AND k.days <= f.upper_fence) AS BIGINT) AS upper_whisker,
       CAST(count(*) FILTER (WHERE k.days < f.lower_fence OR k.days > f.upper_fence) AS BIGINT) AS outliers
FROM f JOIN k ON k.factor = f.factor AND k.level = f.level
GROUP BY ALL
