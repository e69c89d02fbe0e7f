WITH flat AS (SELECT page_id, count(*) AS n FROM recall_records GROUP BY page_id),
js AS (SELECT page_id, count(*) AS n FROM {parsed_pages} p GROUP BY page_id)
SELECT p.batch, p.delivery, count(*) AS pages,
       CAST(sum(CASE WHEN p.attempt = 2 THEN 1 ELSE 0 END) AS BIGINT) AS refetched,
       CAST(sum(CASE WHEN p.n_results = 0 THEN 1 ELSE 0 END) AS BIGINT) AS empty_pages,
       CAST(sum(p.n_results) AS BIGINT) AS announced,
       CAST(sum(CASE WHEN p.delivery = 'json' THEN coalesce(js.n, 0) ELSE coalesce(flat.n, 0) END) AS BIGINT) AS received,
       min(p.fetched_at) AS first_fetch, max(p.fetched_at) AS last_fetch
FROM recall_pages p LEFT JOIN flat ON flat.page_id = p.page_id LEFT JOIN js ON js.page_id = p.page_id
GROUP BY p.batch, p.delivery
