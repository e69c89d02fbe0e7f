-- Records of the JSON page bodies that parse, with their page and 1-based position.
SELECT rec ->> 'recall_number' AS recall_number, rec ->> 'event_id' AS event_id,
       rec ->> 'status' AS status, rec ->> 'recall_initiation_date' AS recall_initiation_date,
       rec ->> 'termination_date' AS termination_date,
       rec ->> 'center_classification_date' AS center_classification_date,
       rec ->> 'report_date' AS report_date, rec ->> 'classification' AS classification,
       rec ->> 'voluntary_mandated' AS voluntary_mandated,
       rec ->> 'initial_firm_notification' AS initial_firm_notification,
       rec ->> 'reason_for_recall' AS reason_for_recall,
       rec ->> 'distribution_pattern' AS distribution_pattern, rec ->> 'state' AS state,
       rec ->> 'country' AS country, rec ->> 'city' AS city, rec ->> 'postal_code' AS postal_code,
       rec ->> 'address_1' AS address_1, rec ->> 'address_2' AS address_2,
       rec ->> 'recalling_firm' AS recalling_firm, rec ->> 'product_description' AS product_description,
       rec ->> 'product_quantity' AS product_quantity, rec ->> 'product_type' AS product_type,
       rec ->> 'code_info' AS code_info, rec ->> 'more_code_info' AS more_code_info,
       CAST(page_id AS BIGINT) AS page_id, CAST(pos AS INTEGER) AS ordinal_results, batch
FROM (
    SELECT page_id, batch, unnest(recs) AS rec, unnest(range(1, len(recs) + 1)) AS pos
    FROM (
        SELECT page_id, batch, CAST(json_extract(body, '$.results') AS JSON[]) AS recs
        FROM page_bodies
        WHERE json_valid(body) AND json_type(json_extract(body, '$.results')) = 'ARRAY'
    ) b
) x
