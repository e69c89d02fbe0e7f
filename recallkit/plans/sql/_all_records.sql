-- Flattened records together with the records of the parsed JSON pages.
SELECT recall_number, event_id, status, recall_initiation_date, termination_date,
       center_classification_date, report_date, classification, voluntary_mandated,
       initial_firm_notification, reason_for_recall, distribution_pattern, state, country, city,
       postal_code, address_1, address_2, recalling_firm, product_description, product_quantity,
       product_type, code_info, more_code_info, page_id, ordinal_results, batch
FROM recall_records
UNION ALL
SELECT * FROM {parsed_pages} p
