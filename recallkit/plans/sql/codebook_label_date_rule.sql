WITH src AS (SELECT * FROM {event_table} s),
lv AS (
    SELECT variable, value, CAST(count(*) AS BIGINT) AS n FROM (
        SELECT 'center_classification_date' AS variable, CAST(center_classification_date AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'classification' AS variable, CAST(classification AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'country' AS variable, CAST(country AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'date1year' AS variable, CAST(date1year AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'distribution_pattern' AS variable, CAST(distribution_pattern AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'event_id' AS variable, CAST(event_id AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'general_reason' AS variable, CAST(general_reason AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'initial_firm_notification' AS variable, CAST(initial_firm_notification AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'product_description' AS variable, CAST(product_description AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'product_quantity' AS variable, CAST(product_quantity AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'product_type' AS variable, CAST(product_type AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'reason_for_recall' AS variable, CAST(reason_for_recall AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'recall_initiation_date' AS variable, CAST(recall_initiation_date AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'recall_number' AS variable, CAST(recall_number AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'recalling_firm' AS variable, CAST(recalling_firm AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'state' AS variable, CAST(state AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'status' AS variable, CAST(status AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'termination_date' AS variable, CAST(termination_date AS VARCHAR) AS value FROM src
        UNION ALL SELECT 'usda_region' AS variable, CAST(usda_region AS VARCHAR) AS value FROM src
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
        (1, 'center_classification_date', 'date of the hazard classification', 'Character'),
        (2, 'classification', 'hazard class, from I (most serious) to III', 'Character'),
        (3, 'country', 'country of the firm', 'Character'),
        (4, 'date1', 'recall_initiation_date', 'Date'),
        (5, 'date1year', 'year in which the recall began', 'Character'),
        (6, 'date4', 'recall_termination_date', 'Date'),
        (7, 'days', 'days from start date to end date of the recall', 'Date'),
        (8, 'distribution_pattern', 'where the product was sold', 'Character'),
        (9, 'event_id', 'number of the recall event', 'Character'),
        (10, 'general_reason', 'reason group, by keywords', 'Character'),
        (11, 'initial_firm_notification', 'how the firm first told its customers', 'Character'),
        (12, 'product_description', 'what the product is', 'Character'),
        (13, 'product_quantity', 'how much of the product was recalled', 'Character'),
        (14, 'product_type', 'kind of product', 'Character'),
        (15, 'reason_for_recall', 'why the product was recalled, in the firm''s words', 'Character'),
        (16, 'recall_initiation_date', 'date on which the recall began, as delivered', 'Character'),
        (17, 'recall_number', 'number of the product record', 'Character'),
        (18, 'recalling_firm', 'firm that recalls the product', 'Character'),
        (19, 'state', 'state or province of the firm', 'Character'),
        (20, 'status', 'state of the recall', 'Character'),
        (21, 'termination_date', 'date on which the recall ended, as delivered', 'Character'),
        (22, 'usda_region', 'USDA region of the firm''s state', 'Character'),
        (23, 'voluntary_mandated', 'who started the recall', 'Character')
    ) t(position, variable, label, kind)
),
rows AS (
    SELECT 'date1' AS variable, CAST(count(date1) AS BIGINT) AS n, 'Range' AS value, CAST(NULL AS VARCHAR) AS percent, coalesce(upper(strftime(CAST(min(date1) AS DATE), '%d%b%Y')), '.') || ' to ' || coalesce(upper(strftime(CAST(max(date1) AS DATE), '%d%b%Y')), '.') || ' (Missing = ' || CAST(count(*) - count(date1) AS VARCHAR) || ')' AS summary FROM src
    UNION ALL
    SELECT 'date4' AS variable, CAST(count(date4) AS BIGINT) AS n, 'Range' AS value, CAST(NULL AS VARCHAR) AS percent, coalesce(upper(strftime(CAST(min(date4) AS DATE), '%d%b%Y')), '.') || ' to ' || coalesce(upper(strftime(CAST(max(date4) AS DATE), '%d%b%Y')), '.') || ' (Missing = ' || CAST(count(*) - count(date4) AS VARCHAR) || ')' AS summary FROM src
    UNION ALL
    SELECT 'days' AS variable, CAST(count(days) AS BIGINT) AS n, 'Range' AS value, CAST(NULL AS VARCHAR) AS percent, coalesce(upper(strftime(DATE '1960-01-01' + CAST(floor(min(days)) AS INTEGER), '%d%b%Y')), '.') || ' to ' || coalesce(upper(strftime(DATE '1960-01-01' + CAST(floor(max(days)) AS INTEGER), '%d%b%Y')), '.') || ' (Missing = ' || CAST(count(*) - count(days) AS VARCHAR) || ')' AS summary FROM src
    UNION ALL
    SELECT l.variable, l.n, l.value,
           CASE WHEN l.value IS NOT NULL THEN CASE WHEN (p.nonnull) > 0 THEN CAST(((l.n) * 2000 + (p.nonnull)) // (2 * (p.nonnull)) // 10 AS VARCHAR) || '.' || CAST(((l.n) * 2000 + (p.nonnull)) // (2 * (p.nonnull)) % 10 AS VARCHAR) END END AS percent,
           CAST(NULL AS VARCHAR) AS summary
    FROM lv l JOIN pv p ON p.variable = l.variable
    WHERE (list_contains(CAST([] AS VARCHAR[]), l.variable) AND p.distinct_n < 15)
       OR (NOT list_contains(CAST([] AS VARCHAR[]), l.variable) AND p.distinct_n <= 15)
    UNION ALL
    SELECT p.variable, p.nonnull, 'ID''s', CAST(NULL AS VARCHAR),
           'Unique values = ' || CAST(p.distinct_n AS VARCHAR) || ', Missing = ' || CAST(p.nulls AS VARCHAR)
    FROM pv p
    WHERE NOT list_contains(CAST([] AS VARCHAR[]), p.variable) AND p.distinct_n > 15
)
SELECT CAST(m.position AS INTEGER) AS position, r.variable, CAST(m.label AS VARCHAR) AS label, m.kind, r.n, r.value, r.percent, r.summary
FROM rows r JOIN meta m ON m.variable = r.variable
