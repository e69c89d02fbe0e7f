SELECT event_id, termination_date, days,
       CASE WHEN date1 IS NULL THEN 'bad start' WHEN date4 IS NULL THEN 'bad end' ELSE 'end before start' END AS cause
FROM {event_table} e
WHERE days IS NULL OR days < 0
