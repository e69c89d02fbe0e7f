WITH r AS (
    SELECT 'voluntary_mandated' AS factor, event_id, CAST(voluntary_mandated AS VARCHAR) AS level, days FROM {event_table} e
    UNION ALL SELECT 'usda_region' AS factor, event_id, CAST(usda_region AS VARCHAR) AS level, days FROM {event_table} e
    UNION ALL SELECT 'general_reason' AS factor, event_id, CAST(general_reason AS VARCHAR) AS level, days FROM {event_table} e
    UNION ALL SELECT 'initial_firm_notification' AS factor, event_id, CAST(initial_firm_notification AS VARCHAR) AS level, days FROM {event_table} e
    UNION ALL SELECT 'classification' AS factor, event_id, CAST(classification AS VARCHAR) AS level, days FROM {event_table} e
    UNION ALL SELECT 'date1year' AS factor, event_id, CAST(date1year AS VARCHAR) AS level, days FROM {event_table} e
),
k AS (SELECT factor, level, days FROM r WHERE days IS NOT NULL AND level IS NOT NULL),
ranked AS (
    SELECT factor, level, days,
           rank() OVER (PARTITION BY factor ORDER BY days) + (count(*) OVER (PARTITION BY factor, days) - 1) / 2.0 AS midrank
    FROM k
),
grp AS (SELECT factor, level, count(*) AS n_g, avg(midrank) AS r_g FROM ranked GROUP BY factor, level),
tot AS (SELECT factor, sum(n_g) AS big_n, count(*) AS groups FROM grp GROUP BY factor),
ties AS (
    SELECT factor, sum(CAST(t AS DOUBLE) * t * t - t) AS tie_sum
    FROM (SELECT factor, days, count(*) AS t FROM k GROUP BY factor, days) x GROUP BY factor
),
ss AS (
    SELECT g.factor, sum(g.n_g * (g.r_g - (t.big_n + 1) / 2.0) * (g.r_g - (t.big_n + 1) / 2.0)) AS ss
    FROM grp g JOIN tot t ON t.factor = g.factor GROUP BY g.factor
),
h AS (
    SELECT t.factor, CAST(t.big_n AS BIGINT) AS n, CAST(t.groups AS BIGINT) AS groups,
           CASE WHEN t.groups > 1 AND 1 - x.tie_sum / (CAST(t.big_n AS DOUBLE) ^ 3 - t.big_n) > 0
                THEN 12.0 / (t.big_n * (t.big_n + 1.0)) * s.ss / (1 - x.tie_sum / (CAST(t.big_n AS DOUBLE) ^ 3 - t.big_n)) END AS h,
           CAST(t.groups - 1 AS BIGINT) AS df
    FROM tot t JOIN ties x ON x.factor = t.factor JOIN ss s ON s.factor = t.factor
),
p AS (
    -- Chi-square upper tail: 1 - P(df/2, h/2), P summed as its power series.
    SELECT *, CASE WHEN h IS NULL THEN NULL WHEN h <= 0 THEN 1.0 ELSE greatest(0.0, 1.0 - list_sum(list_transform(
               range(0, CAST(h / 2 + 20 * sqrt(h / 2) + 200 AS BIGINT)),
               lambda j: exp(-(h / 2) + (df / 2.0 + j) * ln(h / 2) - lgamma(df / 2.0 + j + 1))))) END AS p_value
    FROM h
)
SELECT f.factor, CAST(coalesce(p.n, 0) AS BIGINT) AS n, CAST(coalesce(p.groups, 0) AS BIGINT) AS groups, p.h, p.df,
       p.p_value, p.p_value < 0.05 AS reject
FROM (VALUES ('voluntary_mandated'), ('usda_region'), ('general_reason'), ('initial_firm_notification'), ('classification'), ('date1year')) f(factor) LEFT JOIN p ON p.factor = f.factor
