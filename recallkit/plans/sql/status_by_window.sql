SELECT batch, status, rows, 100.0 * rows / sum(rows) OVER (PARTITION BY batch) AS share
FROM (SELECT batch, NULLIF(rtrim(status), '') AS status, count(*) AS rows FROM recall_records GROUP BY ALL) c
