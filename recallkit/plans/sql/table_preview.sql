SELECT CAST(row_number() OVER (ORDER BY event_id) AS INTEGER) AS position, *
FROM (SELECT * FROM {event_table} e ORDER BY event_id LIMIT 5) f
