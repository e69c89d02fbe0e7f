WITH v AS (SELECT list_sort(list(days) FILTER (WHERE days IS NOT NULL)) AS xs, count(days) AS n FROM {event_table} e),
p AS (SELECT unnest([0, 1, 5, 10, 25, 50, 75, 90, 95, 99, 100]) AS percent)
SELECT CAST(percent AS INTEGER) AS percent, CAST(CASE WHEN n = 0 THEN NULL WHEN percent = 0 THEN xs[1] WHEN percent = 100 THEN xs[n] WHEN (n * percent) % 100 <> 0 THEN xs[(n * percent) // 100 + 1] ELSE (xs[(n * percent) // 100] + xs[(n * percent) // 100 + 1]) / 2.0 END AS DOUBLE) AS value
FROM v, p
