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
    SELECT factor, level, count(*) AS n, list_sort(list(days)) AS xs, median(days) AS median
    FROM k GROUP BY factor, level
),
-- The chance that k of n values lie below the true median, and up to k
chances AS (
    SELECT factor, level, x.k, exp(lgamma(n + 1) - lgamma(x.k + 1) - lgamma(n - x.k + 1) - n * ln(2)) AS chance
    FROM g, unnest(range(n + 1)) AS x(k)
),
tails AS (SELECT factor, level, sum(chance) OVER (PARTITION BY factor, level ORDER BY k) AS tail FROM chances),
ranks AS (SELECT factor, level, count(*) FILTER (WHERE tail <= 0.025) AS place FROM tails GROUP BY factor, level)
SELECT factor, level, CAST(n AS BIGINT) AS n, CAST(median AS DOUBLE) AS median,
       CAST(CASE WHEN place > 0 THEN xs[place] END AS BIGINT) AS lower,
       CAST(CASE WHEN place > 0 THEN xs[n + 1 - place] END AS BIGINT) AS upper
FROM g JOIN ranks USING (factor, level)
