SELECT recall_number, list_sort(list(DISTINCT ds)) AS batches, count(*) AS copies
FROM {selected} s GROUP BY recall_number
HAVING count(DISTINCT ds) >= 2
