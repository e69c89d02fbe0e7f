WITH c AS (SELECT country, count(event_id) AS count_event FROM {event_table} e WHERE country IS NOT NULL GROUP BY ALL)
SELECT o.area_code, o.segment, o.vertex_order, o.lat, o.long, c.count_event
FROM area_outlines o LEFT JOIN c ON o.area_code = c.country
WHERE o.area_type = 'country'
