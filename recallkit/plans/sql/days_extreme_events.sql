SELECT 'lowest' AS side, CAST(row_number() OVER (ORDER BY days, event_id) AS INTEGER) AS rank, event_id, days
FROM (SELECT event_id, days FROM {event_table} e WHERE days IS NOT NULL ORDER BY days, event_id LIMIT 5) lo
UNION ALL
SELECT 'highest', CAST(row_number() OVER (ORDER BY days DESC, event_id) AS INTEGER), event_id, days
FROM (SELECT event_id, days FROM {event_table} e WHERE days IS NOT NULL ORDER BY days DESC, event_id LIMIT 5) hi
