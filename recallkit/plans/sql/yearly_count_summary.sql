SELECT CAST(count(*) AS BIGINT) AS years, avg(n) AS mean_n, stddev_samp(n) AS sd_n,
       CAST(min(n) AS BIGINT) AS min_n, CAST(max(n) AS BIGINT) AS max_n
FROM (SELECT date1year, count(*) AS n FROM {event_table} e WHERE date1year IS NOT NULL GROUP BY ALL) c
