WITH e AS (SELECT * FROM {event_table} e),
totals AS (SELECT usda_region, count(event_id) AS count_event FROM e GROUP BY ALL),
resp AS (
    SELECT s.state, s.usda_region, t.count_event
    FROM (SELECT DISTINCT state, usda_region FROM e WHERE state IS NOT NULL) s
    LEFT JOIN totals t ON t.usda_region IS NOT DISTINCT FROM s.usda_region
)
SELECT o.area_code, o.segment, o.vertex_order, o.lat, o.long, r.usda_region, r.count_event
FROM area_outlines o LEFT JOIN resp r ON o.area_code = r.state
WHERE o.area_type = 'state'
