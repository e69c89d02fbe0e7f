SELECT event_id, count(*) AS rows, count(DISTINCT recall_number) AS products, count(DISTINCT ds) AS batches
FROM {complete} c GROUP BY ALL
