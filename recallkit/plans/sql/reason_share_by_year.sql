SELECT date1year, general_reason, n,
       CASE WHEN general_reason IS NOT NULL
            THEN 100.0 * n / sum(CASE WHEN general_reason IS NOT NULL THEN n ELSE 0 END) OVER (PARTITION BY date1year) END AS share
FROM (SELECT date1year, general_reason, count(*) AS n FROM {event_table} e GROUP BY ALL) c
