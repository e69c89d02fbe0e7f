SELECT usda_region, general_reason, n,
       CASE WHEN general_reason IS NOT NULL
            THEN 100.0 * n / nullif(sum(CASE WHEN general_reason IS NOT NULL THEN n ELSE 0 END) OVER (PARTITION BY usda_region), 0) END AS percent
FROM (SELECT usda_region, general_reason, count(*) AS n FROM {event_table} e GROUP BY ALL) c
