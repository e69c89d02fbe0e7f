SELECT event_id, days,
       rank() OVER (ORDER BY days) + (count(*) OVER (PARTITION BY days) - 1) / 2.0 AS midrank
FROM {event_table} e
WHERE days IS NOT NULL
