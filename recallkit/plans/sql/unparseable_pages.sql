SELECT page_id, batch, fetched_at, CAST(length(body) AS INTEGER) AS length
FROM page_bodies WHERE NOT json_valid(body)
