SELECT general_reason, n, 100.0 * n / sum(n) OVER () AS percent,
       CAST(sum(n) OVER (ORDER BY position ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cum_n,
       100.0 * sum(n) OVER (ORDER BY position ROWS UNBOUNDED PRECEDING) / sum(n) OVER () AS cum_percent,
       position
FROM (
    SELECT general_reason, n, CAST(row_number() OVER (ORDER BY n DESC, general_reason NULLS FIRST) AS INTEGER) AS position
    FROM (SELECT general_reason, count(*) AS n FROM {event_table} e GROUP BY ALL) c
) r
