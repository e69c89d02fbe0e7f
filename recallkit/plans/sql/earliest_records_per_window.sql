SELECT ds AS batch, CAST(position AS INTEGER) AS position, recall_number, event_id, recall_initiation_date, page_id, ordinal_results
FROM (
    SELECT *, row_number() OVER (PARTITION BY ds ORDER BY recall_initiation_date NULLS FIRST, recall_number NULLS FIRST,
                                 page_id, ordinal_results) AS position
    FROM {selected} s
) r
WHERE position <= 1000
