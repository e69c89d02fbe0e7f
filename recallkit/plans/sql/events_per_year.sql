SELECT date1year, n,
       CASE WHEN date1year IS NOT NULL
            THEN 100.0 * n / sum(CASE WHEN date1year IS NOT NULL THEN n ELSE 0 END) OVER () END AS percent
FROM (SELECT date1year, count(*) AS n FROM {event_table} e GROUP BY ALL) c
