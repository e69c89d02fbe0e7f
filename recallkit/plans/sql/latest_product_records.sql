WITH flat AS (
    SELECT r.* EXCLUDE (page_id, ordinal_results, batch), r.page_id, r.ordinal_results, r.batch, p.fetched_at, 0 AS from_body
    FROM (SELECT recall_number, event_id, status, recall_initiation_date, termination_date,
                 center_classification_date, report_date, classification, voluntary_mandated,
                 initial_firm_notification, reason_for_recall, distribution_pattern, state, country, city,
                 postal_code, address_1, address_2, recalling_firm, product_description, product_quantity,
                 product_type, code_info, more_code_info, page_id, ordinal_results, batch FROM recall_records) r
    LEFT JOIN recall_pages p ON p.page_id = r.page_id
    UNION ALL
    SELECT b.*, p.fetched_at, 1 FROM {parsed_pages} b JOIN page_bodies p ON p.page_id = b.page_id
), trimmed AS (
    SELECT NULLIF(rtrim(COLUMNS(* EXCLUDE (page_id, ordinal_results, fetched_at, from_body, batch))), ''),
           page_id, ordinal_results, batch, fetched_at, from_body
    FROM flat
), numbered AS (
    SELECT *, count(*) OVER (PARTITION BY recall_number) AS copies,
           row_number() OVER (PARTITION BY recall_number ORDER BY fetched_at DESC NULLS LAST, page_id DESC,
                              ordinal_results DESC, from_body DESC) AS place
    FROM trimmed WHERE recall_number IS NOT NULL
)
SELECT * EXCLUDE (from_body, place) FROM numbered WHERE place = 1
