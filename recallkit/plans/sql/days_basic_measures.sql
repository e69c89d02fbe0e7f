WITH e AS (SELECT days FROM {event_table} e),
cnts AS (SELECT days, count(*) AS c FROM e WHERE days IS NOT NULL GROUP BY days),
v AS (
    SELECT list_sort(list(days) FILTER (WHERE days IS NOT NULL)) AS xs, count(days) AS n,
           count(*) - count(days) AS nmiss, count(*) AS total, avg(days) AS mean,
           stddev_samp(days) AS std, var_samp(days) AS variance, max(days) - min(days) AS range
    FROM e
)
SELECT CAST(n AS BIGINT) AS n, CAST(nmiss AS BIGINT) AS nmiss,
       CASE WHEN total > 0 THEN 100.0 * nmiss / total END AS missing_percent,
       mean, CAST(CASE WHEN n = 0 THEN NULL WHEN 50 = 0 THEN xs[1] WHEN 50 = 100 THEN xs[n] WHEN (n * 50) % 100 <> 0 THEN xs[(n * 50) // 100 + 1] ELSE (xs[(n * 50) // 100] + xs[(n * 50) // 100 + 1]) / 2.0 END AS DOUBLE) AS median,
       (SELECT days FROM cnts WHERE c >= 2 ORDER BY c DESC, days LIMIT 1) AS mode,
       std, variance, CAST(range AS BIGINT) AS range,
       CAST(CASE WHEN n = 0 THEN NULL WHEN 75 = 0 THEN xs[1] WHEN 75 = 100 THEN xs[n] WHEN (n * 75) % 100 <> 0 THEN xs[(n * 75) // 100 + 1] ELSE (xs[(n * 75) // 100] + xs[(n * 75) // 100 + 1]) / 2.0 END AS DOUBLE) - CAST(CASE WHEN n = 0 THEN NULL WHEN 25 = 0 THEN xs[1] WHEN 25 = 100 THEN xs[n] WHEN (n * 25) % 100 <> 0 THEN xs[(n * 25) // 100 + 1] ELSE (xs[(n * 25) // 100] + xs[(n * 25) // 100 + 1]) / 2.0 END AS DOUBLE) AS iqr
FROM v
