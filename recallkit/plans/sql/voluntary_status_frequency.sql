SELECT voluntary_mandated, n,
       100.0 * n / sum(n) OVER () AS percent,
       CAST(sum(n) OVER (ORDER BY voluntary_mandated NULLS FIRST ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cum_n,
       100.0 * sum(n) OVER (ORDER BY voluntary_mandated NULLS FIRST ROWS UNBOUNDED PRECEDING) / sum(n) OVER () AS cum_percent
FROM (SELECT voluntary_mandated, count(*) AS n FROM {event_table} e GROUP BY ALL) c
