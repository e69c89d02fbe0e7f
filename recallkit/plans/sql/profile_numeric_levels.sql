SELECT variable, label, kind, n, value, percent, summary FROM (
WITH src AS (SELECT * FROM recall_pages s),
lv AS (
    SELECT variable, value, CAST(count(*) AS BIGINT) AS n FROM (
        SELECT 'attempt' AS variable, CAST(attempt AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'batch' AS variable, CAST(batch AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'delivery' AS variable, CAST(delivery AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'http_status' AS variable, CAST(http_status AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'meta_total' AS variable, CAST(meta_total AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'n_results' AS variable, CAST(n_results AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'page_id' AS variable, CAST(page_id AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'page_limit' AS variable, CAST(page_limit AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'search' AS variable, CAST(search AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'skip' AS variable, CAST(skip AS VARCHAR) AS value FROM src
    ) x GROUP BY variable, value
),
pv AS (
    SELECT variable, count(value) AS distinct_n,
           CAST(coalesce(sum(n) FILTER (WHERE value IS NOT NULL), 0) AS BIGINT) AS nonnull,
           CAST(coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS BIGINT) AS nulls
    FROM lv GROUP BY variable
),
meta AS (
    SELECT * FROM (VALUES
        (1, 'attempt', NULL, 'Numeric'),
        (2, 'batch', NULL, 'Character'),
        (3, 'delivery', NULL, 'Character'),
        (4, 'fetched_at', NULL, 'Date'),
        (5, 'http_status', NULL, 'Numeric'),
        (6, 'meta_total', NULL, 'Numeric'),
        (7, 'n_results', NULL, 'Numeric'),
        (8, 'page_id', NULL, 'Numeric'),
        (9, 'page_limit', NULL, 'Numeric'),
        (10, 'search', NULL, 'Character'),
        (11, 'skip', NULL, 'Numeric'),
        (12, 'window_end', NULL, 'Date'),
        (13, 'window_start', NULL, 'Date')
    ) t(position, variable, label, kind)
),
rows AS (
    SELECT 'attempt' AS variable, CAST(count(attempt) AS BIGINT) AS n, 'Range' AS value, CAST(NULL AS VARCHAR) AS percent, coalesce(CAST(min(attempt) AS VARCHAR), '.') || ' - ' || coalesce(CAST(max(attempt) AS VARCHAR), '.') || ' (Mean = ' || coalesce(CASE WHEN count(attempt) > 0 THEN (CASE WHEN sum(attempt) < 0 AND ((200 * abs(sum(attempt)) + count(attempt)) // (2 * count(attempt))) > 0 THEN '-' ELSE '' END) || CAST(((200 * abs(sum(attempt)) + count(attempt)) // (2 * count(attempt))) // 100 AS VARCHAR) || '.' || lpad(CAST(((200 * abs(sum(attempt)) + count(attempt)) // (2 * count(attempt))) % 100 AS VARCHAR), 2, '0') END, '.') || ', Missing = ' || CAST(count(*) - count(attempt) AS VARCHAR) || ')' AS summary FROM src HAVING count(DISTINCT attempt) >= 15
    UNION ALL
    SELECT 'fetched_at' AS variable, CAST(count(fetched_at) AS BIGINT) AS n, 'Range' AS value, CAST(NULL AS VARCHAR) AS percent, coalesce(upper(strftime(CAST(min(fetched_at) AS DATE), '%d%b%Y')), '.') || ' to ' || coalesce(upper(strftime(CAST(max(fetched_at) AS DATE), '%d%b%Y')), '.') || ' (Missing = ' || CAST(count(*) - count(fetched_at) AS VARCHAR) || ')' AS summary FROM src
    UNION ALL
    SELECT 'http_status' AS variable, CAST(count(http_status) AS BIGINT) AS n, 'Range' AS value, CAST(NULL AS VARCHAR) AS percent, coalesce(CAST(min(http_status) AS VARCHAR), '.') || ' - ' || coalesce(CAST(max(http_status) AS VARCHAR), '.') || ' (Mean = ' || coalesce(CASE WHEN count(http_status) > 0 THEN (CASE WHEN sum(http_status) < 0 AND ((200 * abs(sum(http_status)) + count(http_status)) // (2 * count(http_status))) > 0 THEN '-' ELSE '' END) || CAST(((200 * abs(sum(http_status)) + count(http_status)) // (2 * count(http_status))) // 100 AS VARCHAR) || '.' || lpad(CAST(((200 * abs(sum(http_status)) + count(http_status)) // (2 * count(http_status))) % 100 AS VARCHAR), 2, '0') END, '.') || ', Missing = ' || CAST(count(*) - count(http_status) AS VARCHAR) || ')' AS summary FROM src HAVING count(DISTINCT http_status) >= 15
    UNION ALL
    SELECT 'meta_total' AS variable, CAST(count(meta_total) AS BIGINT) AS n, 'Range' AS value, CAST(NULL AS VARCHAR) AS percent, coalesce(CAST(min(meta_total) AS VARCHAR), '.') || ' - ' || coalesce(CAST(max(meta_total) AS VARCHAR), '.') || ' (Mean = ' || coalesce(CASE WHEN count(meta_total) > 0 THEN (CASE WHEN sum(meta_total) < 0 AND ((200 * abs(sum(meta_total)) + count(meta_total)) // (2 * count(meta_total))) > 0 THEN '-' ELSE '' END) || CAST(((200 * abs(sum(meta_total)) + count(meta_total)) // (2 * count(meta_total))) // 100 AS VARCHAR) || '.' || lpad(CAST(((200 * abs(sum(meta_total)) + count(meta_total)) // (2 * count(meta_total))) % 100 AS VARCHAR), 2, '0') END, '.') || ', Missing = ' || CAST(count(*) - count(meta_total) AS VARCHAR) || ')' AS summary FROM src HAVING count(DISTINCT meta_total) >= 15
    UNION ALL
    SELECT 'n_results' AS variable, CAST(count(n_results) AS BIGINT) AS n, 'Range' AS value, CAST(NULL AS VARCHAR) AS percent, coalesce(CAST(min(n_results) AS VARCHAR), '.') || ' - ' || coalesce(CAST(max(n_results) AS VARCHAR), '.') || ' (Mean = ' || coalesce(CASE WHEN count(n_results) > 0 THEN (CASE WHEN sum(n_results) < 0 AND ((200 * abs(sum(n_results)) + count(n_results)) // (2 * count(n_results))) > 0 THEN '-' ELSE '' END) || CAST(((200 * abs(sum(n_results)) + count(n_results)) // (2 * count(n_results))) // 100 AS VARCHAR) || '.' || lpad(CAST(((200 * abs(sum(n_results)) + count(n_results)) // (2 * count(n_results))) % 100 AS VARCHAR), 2, '0') END, '.') || ', Missing = ' || CAST(count(*) - count(n_results) AS VARCHAR) || ')' AS summary FROM src HAVING count(DISTINCT n_results) >= 15
    UNION ALL
    SELECT 'page_id' AS variable, CAST(count(page_id) AS BIGINT) AS n, 'Range' AS value, CAST(NULL AS VARCHAR) AS percent, coalesce(CAST(min(page_id) AS VARCHAR), '.') || ' - ' || coalesce(CAST(max(page_id) AS VARCHAR), '.') || ' (Mean = ' || coalesce(CASE WHEN count(page_id) > 0 THEN (CASE WHEN sum(page_id) < 0 AND ((200 * abs(sum(page_id)) + count(page_id)) // (2 * count(page_id))) > 0 THEN '-' ELSE '' END) || CAST(((200 * abs(sum(page_id)) + count(page_id)) // (2 * count(page_id))) // 100 AS VARCHAR) || '.' || lpad(CAST(((200 * abs(sum(page_id)) + count(page_id)) // (2 * count(page_id))) % 100 AS VARCHAR), 2, '0') END, '.') || ', Missing = ' || CAST(count(*) - count(page_id) AS VARCHAR) || ')' AS summary FROM src HAVING count(DISTINCT page_id) >= 15
    UNION ALL
    SELECT 'page_limit' AS variable, CAST(count(page_limit) AS BIGINT) AS n, 'Range' AS value, CAST(NULL AS VARCHAR) AS percent, coalesce(CAST(min(page_limit) AS VARCHAR), '.') || ' - ' || coalesce(CAST(max(page_limit) AS VARCHAR), '.') || ' (Mean = ' || coalesce(CASE WHEN count(page_limit) > 0 THEN (CASE WHEN sum(page_limit) < 0 AND ((200 * abs(sum(page_limit)) + count(page_limit)) // (2 * count(page_limit))) > 0 THEN '-' ELSE '' END) || CAST(((200 * abs(sum(page_limit)) + count(page_limit)) // (2 * count(page_limit))) // 100 AS VARCHAR) || '.' || lpad(CAST(((200 * abs(sum(page_limit)) + count(page_limit)) // (2 * count(page_limit))) % 100 AS VARCHAR), 2, '0') END, '.') || ', Missing = ' || CAST(count(*) - count(page_limit) AS VARCHAR) || ')' AS summary FROM src HAVING count(DISTINCT page_limit) >= 15
    UNION ALL
    SELECT 'skip' AS variable, CAST(count(skip) AS BIGINT) AS n, 'Range' AS value, CAST(NULL AS VARCHAR) AS percent, coalesce(CAST(min(skip) AS VARCHAR), '.') || ' - ' || coalesce(CAST(max(skip) AS VARCHAR), '.') || ' (Mean = ' || coalesce(CASE WHEN count(skip) > 0 THEN (CASE WHEN sum(skip) < 0 AND ((200 * abs(sum(skip)) + count(skip)) // (2 * count(skip))) > 0 THEN '-' ELSE '' END) || CAST(((200 * abs(sum(skip)) + count(skip)) // (2 * count(skip))) // 100 AS VARCHAR) || '.' || lpad(CAST(((200 * abs(sum(skip)) + count(skip)) // (2 * count(skip))) % 100 AS VARCHAR), 2, '0') END, '.') || ', Missing = ' || CAST(count(*) - count(skip) AS VARCHAR) || ')' AS summary FROM src HAVING count(DISTINCT skip) >= 15
    UNION ALL
    SELECT 'window_end' AS variable, CAST(count(window_end) AS BIGINT) AS n, 'Range' AS value, CAST(NULL AS VARCHAR) AS percent, coalesce(upper(strftime(CAST(min(window_end) AS DATE), '%d%b%Y')), '.') || ' to ' || coalesce(upper(strftime(CAST(max(window_end) AS DATE), '%d%b%Y')), '.') || ' (Missing = ' || CAST(count(*) - count(window_end) AS VARCHAR) || ')' AS summary FROM src
    UNION ALL
    SELECT 'window_start' AS variable, CAST(count(window_start) AS BIGINT) AS n, 'Range' AS value, CAST(NULL AS VARCHAR) AS percent, coalesce(upper(strftime(CAST(min(window_start) AS DATE), '%d%b%Y')), '.') || ' to ' || coalesce(upper(strftime(CAST(max(window_start) AS DATE), '%d%b%Y')), '.') || ' (Missing = ' || CAST(count(*) - count(window_start) AS VARCHAR) || ')' AS summary FROM src
    UNION ALL
    SELECT l.variable, l.n, l.value,
           CASE WHEN l.value IS NOT NULL THEN CASE WHEN (p.nonnull) > 0 THEN CAST(((l.n) * 2000 + (p.nonnull)) // (2 * (p.nonnull)) // 10 AS VARCHAR) || '.' || CAST(((l.n) * 2000 + (p.nonnull)) // (2 * (p.nonnull)) % 10 AS VARCHAR) END END AS percent,
           CAST(NULL AS VARCHAR) AS summary
    FROM lv l JOIN pv p ON p.variable = l.variable
    WHERE (list_contains(['attempt', 'http_status', 'meta_total', 'n_results', 'page_id', 'page_limit', 'skip'], l.variable) AND p.distinct_n < 15)
       OR (NOT list_contains(['attempt', 'http_status', 'meta_total', 'n_results', 'page_id', 'page_limit', 'skip'], l.variable) AND p.distinct_n <= 15)
    UNION ALL
    SELECT p.variable, p.nonnull, 'ID''s', CAST(NULL AS VARCHAR),
           'Unique values = ' || CAST(p.distinct_n AS VARCHAR) || ', Missing = ' || CAST(p.nulls AS VARCHAR)
    FROM pv p
    WHERE NOT list_contains(['attempt', 'http_status', 'meta_total', 'n_results', 'page_id', 'page_limit', 'skip'], p.variable) AND p.distinct_n > 15
)
SELECT CAST(m.position AS INTEGER) AS position, r.variable, CAST(m.label AS VARCHAR) AS label, m.kind, r.n, r.value, r.percent, r.summary
FROM rows r JOIN meta m ON m.variable = r.variable
) b WHERE kind = 'Numeric' AND summary IS NULL
