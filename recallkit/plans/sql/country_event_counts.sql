SELECT country, count(event_id) AS count_event FROM {event_table} e GROUP BY ALL
