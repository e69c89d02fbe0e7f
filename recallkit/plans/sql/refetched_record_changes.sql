SELECT recall_number, batch, CAST(count(DISTINCT (recall_number, event_id, status, recall_initiation_date, termination_date, center_classification_date, report_date, classification, voluntary_mandated, initial_firm_notification, reason_for_recall, distribution_pattern, state, country, city, postal_code, address_1, address_2, recalling_firm, product_description, product_quantity, product_type, code_info, more_code_info)) AS BIGINT) AS versions,
       list_sort(list_filter([
        CASE WHEN count(DISTINCT recall_number) + max(CASE WHEN recall_number IS NULL THEN 1 ELSE 0 END) > 1 THEN 'recall_number' END,
        CASE WHEN count(DISTINCT event_id) + max(CASE WHEN event_id IS NULL THEN 1 ELSE 0 END) > 1 THEN 'event_id' END,
        CASE WHEN count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) > 1 THEN 'status' END,
        CASE WHEN count(DISTINCT recall_initiation_date) + max(CASE WHEN recall_initiation_date IS NULL THEN 1 ELSE 0 END) > 1 THEN 'recall_initiation_date' END,
        CASE WHEN count(DISTINCT termination_date) + max(CASE WHEN termination_date IS NULL THEN 1 ELSE 0 END) > 1 THEN 'termination_date' END,
        CASE WHEN count(DISTINCT center_classification_date) + max(CASE WHEN center_classification_date IS NULL THEN 1 ELSE 0 END) > 1 THEN 'center_classification_date' END,
        CASE WHEN count(DISTINCT report_date) + max(CASE WHEN report_date IS NULL THEN 1 ELSE 0 END) > 1 THEN 'report_date' END,
        CASE WHEN count(DISTINCT classification) + max(CASE WHEN classification IS NULL THEN 1 ELSE 0 END) > 1 THEN 'classification' END,
        CASE WHEN count(DISTINCT voluntary_mandated) + max(CASE WHEN voluntary_mandated IS NULL THEN 1 ELSE 0 END) > 1 THEN 'voluntary_mandated' END,
        CASE WHEN count(DISTINCT initial_firm_notification) + max(CASE WHEN initial_firm_notification IS NULL THEN 1 ELSE 0 END) > 1 THEN 'initial_firm_notification' END,
        CASE WHEN count(DISTINCT reason_for_recall) + max(CASE WHEN reason_for_recall IS NULL THEN 1 ELSE 0 END) > 1 THEN 'reason_for_recall' END,
        CASE WHEN count(DISTINCT distribution_pattern) + max(CASE WHEN distribution_pattern IS NULL THEN 1 ELSE 0 END) > 1 THEN 'distribution_pattern' END,
        CASE WHEN count(DISTINCT state) + max(CASE WHEN state IS NULL THEN 1 ELSE 0 END) > 1 THEN 'state' END,
        CASE WHEN count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) > 1 THEN 'country' END,
        CASE WHEN count(DISTINCT city) + max(CASE WHEN city IS NULL THEN 1 ELSE 0 END) > 1 THEN 'city' END,
        CASE WHEN count(DISTINCT postal_code) + max(CASE WHEN postal_code IS NULL THEN 1 ELSE 0 END) > 1 THEN 'postal_code' END,
        CASE WHEN count(DISTINCT address_1) + max(CASE WHEN address_1 IS NULL THEN 1 ELSE 0 END) > 1 THEN 'address_1' END,
        CASE WHEN count(DISTINCT address_2) + max(CASE WHEN address_2 IS NULL THEN 1 ELSE 0 END) > 1 THEN 'address_2' END,
        CASE WHEN count(DISTINCT recalling_firm) + max(CASE WHEN recalling_firm IS NULL THEN 1 ELSE 0 END) > 1 THEN 'recalling_firm' END,
        CASE WHEN count(DISTINCT product_description) + max(CASE WHEN product_description IS NULL THEN 1 ELSE 0 END) > 1 THEN 'product_description' END,
        CASE WHEN count(DISTINCT product_quantity) + max(CASE WHEN product_quantity IS NULL THEN 1 ELSE 0 END) > 1 THEN 'product_quantity' END,
        CASE WHEN count(DISTINCT product_type) + max(CASE WHEN product_type IS NULL THEN 1 ELSE 0 END) > 1 THEN 'product_type' END,
        CASE WHEN count(DISTINCT code_info) + max(CASE WHEN code_info IS NULL THEN 1 ELSE 0 END) > 1 THEN 'code_info' END,
        CASE WHEN count(DISTINCT more_code_info) + max(CASE WHEN more_code_info IS NULL THEN 1 ELSE 0 END) > 1 THEN 'more_code_info' END
       ], lambda x: x IS NOT NULL)) AS fields
FROM recall_records
GROUP BY recall_number, batch
HAVING count(DISTINCT (recall_number, event_id, status, recall_initiation_date, termination_date, center_classification_date, report_date, classification, voluntary_mandated, initial_firm_notification, reason_for_recall, distribution_pattern, state, country, city, postal_code, address_1, address_2, recalling_firm, product_description, product_quantity, product_type, code_info, more_code_info)) > 1
