SELECT event_id, usda_region, state, country, days,
       count(event_id) OVER (PARTITION BY usda_region) AS count_event
FROM {event_table} e
