WITH merged AS (
    SELECT classification, trim(regexp_replace(lower(product_quantity), '[ \t\r\n]+', ' ', 'g')) AS text FROM {latest} r
), read AS (
    SELECT classification, NULLIF(regexp_extract(text, '(?s)^([0-9]{1,3}(?:,[0-9]{3})+(?:\.[0-9]+)?|[0-9]+(?:\.[0-9]+)?) ?(\pL.*)$', 2), '') AS unit,
           TRY_CAST(replace(regexp_extract(text, '(?s)^([0-9]{1,3}(?:,[0-9]{3})+(?:\.[0-9]+)?|[0-9]+(?:\.[0-9]+)?) ?(\pL.*)$', 1), ',', '') AS DOUBLE) AS q
    FROM merged
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY unit ORDER BY q) + (count(*) OVER (PARTITION BY unit, q) - 1) / 2.0 AS midrank FROM read
), grouped AS (
    SELECT unit, classification, count(*) AS records, sum(q) AS total, avg(q) AS mean, min(q) AS min, max(q) AS max,
           avg(midrank) AS mean_rank, list_sort(list(q)) AS xs
    FROM ranked GROUP BY unit, classification
)
SELECT unit, classification, records, total, mean, min,
       CASE WHEN records % 4 <> 0 THEN xs[records // 4 + 1] ELSE (xs[records // 4] + xs[records // 4 + 1]) / 2 END AS q1,
       CASE WHEN records % 2 <> 0 THEN xs[records // 2 + 1] ELSE (xs[records // 2] + xs[records // 2 + 1]) / 2 END AS median,
       CASE WHEN records * 3 % 4 <> 0 THEN xs[records * 3 // 4 + 1] ELSE (xs[records * 3 // 4] + xs[records * 3 // 4 + 1]) / 2 END AS q3,
       max, CASE WHEN unit IS NOT NULL THEN mean_rank END AS mean_rank
FROM grouped
