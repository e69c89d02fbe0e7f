SELECT event_id, recall_number, status, recall_initiation_date, termination_date,
       center_classification_date, classification, voluntary_mandated, initial_firm_notification,
       reason_for_recall, distribution_pattern, state, country, recalling_firm, product_description,
       product_quantity, product_type, ds,
       substr(recall_initiation_date, 1, 4) AS date1year,
       CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}')
            THEN CAST(try_strptime(recall_initiation_date, '%Y%m%d') AS DATE) END AS date1,
       CASE WHEN regexp_full_match(termination_date, '[0-9]{8}')
            THEN CAST(try_strptime(termination_date, '%Y%m%d') AS DATE) END AS date4
FROM {selected} s
WHERE reason_for_recall IS NULL OR distribution_pattern IS NULL OR state IS NULL
   OR country IS NULL OR classification IS NULL OR event_id IS NULL
   OR voluntary_mandated IS NULL OR status IS NULL OR recall_initiation_date IS NULL
   OR termination_date IS NULL OR initial_firm_notification IS NULL
