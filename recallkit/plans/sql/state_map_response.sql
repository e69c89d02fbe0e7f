SELECT DISTINCT count(event_id) OVER (PARTITION BY usda_region) AS count_event, usda_region, state, country, days
FROM {event_table} e
