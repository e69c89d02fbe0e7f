WITH src AS (SELECT * FROM recall_records s),
lv AS (
    SELECT variable, value, CAST(count(*) AS BIGINT) AS n FROM (
        SELECT 'address_1' AS variable, CAST(address_1 AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'address_2' AS variable, CAST(address_2 AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'batch' AS variable, CAST(batch AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'center_classification_date' AS variable, CAST(center_classification_date AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'city' AS variable, CAST(city AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'classification' AS variable, CAST(classification AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'code_info' AS variable, CAST(code_info AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'country' AS variable, CAST(country AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'distribution_pattern' AS variable, CAST(distribution_pattern AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'event_id' AS variable, CAST(event_id AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'initial_firm_notification' AS variable, CAST(initial_firm_notification AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'more_code_info' AS variable, CAST(more_code_info AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'ordinal_results' AS variable, CAST(ordinal_results AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'page_id' AS variable, CAST(page_id AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'postal_code' AS variable, CAST(postal_code AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'product_description' AS variable, CAST(product_description AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'product_quantity' AS variable, CAST(product_quantity AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'product_type' AS variable, CAST(product_type AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'reason_for_recall' AS variable, CAST(reason_for_recall AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'recall_initiation_date' AS variable, CAST(recall_initiation_date AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'recall_number' AS variable, CAST(recall_number AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'recalling_firm' AS variable, CAST(recalling_firm AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'report_date' AS variable, CAST(report_date AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'state' AS variable, CAST(state AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'status' AS variable, CAST(status AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'termination_date' AS variable, CAST(termination_date AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'voluntary_mandated' AS variable, CAST(voluntary_mandated AS VARCHAR) AS value FROM src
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
        (1, 'address_1', NULL, 'Character'),
        (2, 'address_2', NULL, 'Character'),
        (3, 'batch', NULL, 'Character'),
        (4, 'center_classification_date', NULL, 'Character'),
        (5, 'city', NULL, 'Character'),
        (6, 'classification', NULL, 'Character'),
        (7, 'code_info', NULL, 'Character'),
        (8, 'country', NULL, 'Character'),
        (9, 'distribution_pattern', NULL, 'Character'),
        (10, 'event_id', NULL, 'Character'),
        (11, 'initial_firm_notification', NULL, 'Character'),
        (12, 'more_code_info', NULL, 'Character'),
        (13, 'ordinal_results', NULL, 'Numeric'),
        (14, 'page_id', NULL, 'Numeric'),
        (15, 'postal_code', NULL, 'Character'),
        (16, 'product_description', NULL, 'Character'),
        (17, 'product_quantity', NULL, 'Character'),
        (18, 'product_type', NULL, 'Character'),
        (19, 'reason_for_recall', NULL, 'Character'),
        (20, 'recall_initiation_date', NULL, 'Character'),
        (21, 'recall_number', NULL, 'Character'),
        (22, 'recalling_firm', NULL, 'Character'),
        (23, 'report_date', NULL, 'Character'),
        (24, 'state', NULL, 'Character'),
        (25, 'status', NULL, 'Character'),
        (26, 'termination_date', NULL, 'Character'),
        (27, 'voluntary_mandated', NULL, 'Character')
    ) t(position, variable, label, kind)
),
rows AS (
    SELECT 'ordinal_results' AS variable, CAST(count(ordinal_results) AS BIGINT) AS n, 'Range' AS value, CAST(NULL AS VARCHAR) AS percent, coalesce(CAST(min(ordinal_results) AS VARCHAR), '.') || ' - ' || coalesce(CAST(max(ordinal_results) AS VARCHAR), '.') || ' (Mean = ' || coalesce(CASE WHEN count(ordinal_results) > 0 THEN (CASE WHEN sum(ordinal_results) < 0 AND ((200 * abs(sum(ordinal_results)) + count(ordinal_results)) // (2 * count(ordinal_results))) > 0 THEN '-' ELSE '' END) || CAST(((200 * abs(sum(ordinal_results)) + count(ordinal_results)) // (2 * count(ordinal_results))) // 100 AS VARCHAR) || '.' || lpad(CAST(((200 * abs(sum(ordinal_results)) + count(ordinal_results)) // (2 * count(ordinal_results))) % 100 AS VARCHAR), 2, '0') END, '.') || ', Missing = ' || CAST(count(*) - count(ordinal_results) AS VARCHAR) || ')' AS summary FROM src HAVING count(DISTINCT ordinal_results) >= 15
    UNION ALL
    SELECT 'page_id' AS variable, CAST(count(page_id) AS BIGINT) AS n, 'Range' AS value, CAST(NULL AS VARCHAR) AS percent, coalesce(CAST(min(page_id) AS VARCHAR), '.') || ' - ' || coalesce(CAST(max(page_id) AS VARCHAR), '.') || ' (Mean = ' || coalesce(CASE WHEN count(page_id) > 0 THEN (CASE WHEN sum(page_id) < 0 AND ((200 * abs(sum(page_id)) + count(page_id)) // (2 * count(page_id))) > 0 THEN '-' ELSE '' END) || CAST(((200 * abs(sum(page_id)) + count(page_id)) // (2 * count(page_id))) // 100 AS VARCHAR) || '.' || lpad(CAST(((200 * abs(sum(page_id)) + count(page_id)) // (2 * count(page_id))) % 100 AS VARCHAR), 2, '0') END, '.') || ', Missing = ' || CAST(count(*) - count(page_id) AS VARCHAR) || ')' AS summary FROM src HAVING count(DISTINCT page_id) >= 15
    UNION ALL
    SELECT l.variable, l.n, l.value,
           CASE WHEN l.value IS NOT NULL THEN CASE WHEN (p.nonnull) > 0 THEN CAST(((l.n) * 2000 + (p.nonnull)) // (2 * (p.nonnull)) // 10 AS VARCHAR) || '.' || CAST(((l.n) * 2000 + (p.nonnull)) // (2 * (p.nonnull)) % 10 AS VARCHAR) END END AS percent,
           CAST(NULL AS VARCHAR) AS summary
    FROM lv l JOIN pv p ON p.variable = l.variable
    WHERE (list_contains(['ordinal_results', 'page_id'], l.variable) AND p.distinct_n < 15)
       OR (NOT list_contains(['ordinal_results', 'page_id'], l.variable) AND p.distinct_n <= 15)
    UNION ALL
    SELECT p.variable, p.nonnull, 'ID''s', CAST(NULL AS VARCHAR),
           'Unique values = ' || CAST(p.distinct_n AS VARCHAR) || ', Missing = ' || CAST(p.nulls AS VARCHAR)
    FROM pv p
    WHERE NOT list_contains(['ordinal_results', 'page_id'], p.variable) AND p.distinct_n > 15
)
SELECT CAST(m.position AS INTEGER) AS position, r.variable, CAST(m.label AS VARCHAR) AS label, m.kind, r.n, r.value, r.percent, r.summary
FROM rows r JOIN meta m ON m.variable = r.variable
