-- Records that satisfy the feed query: right-trimmed (blank becomes NULL),
-- in an active window, Terminated, a valid yyyyMMdd start date inside the
-- window, and a distribution text matching the target area.
SELECT t.recall_number, t.event_id, t.status, t.recall_initiation_date, t.termination_date,
       t.center_classification_date, t.report_date, t.classification, t.voluntary_mandated,
       t.initial_firm_notification, t.reason_for_recall, t.distribution_pattern, t.state, t.country,
       t.city, t.postal_code, t.address_1, t.address_2, t.recalling_firm, t.product_description,
       t.product_quantity, t.product_type, t.code_info, t.more_code_info,
       t.page_id, t.ordinal_results, t.batch AS ds
FROM (
    SELECT NULLIF(rtrim(recall_number), '') AS recall_number,
           NULLIF(rtrim(event_id), '') AS event_id,
           NULLIF(rtrim(status), '') AS status,
           NULLIF(rtrim(recall_initiation_date), '') AS recall_initiation_date,
           NULLIF(rtrim(termination_date), '') AS termination_date,
           NULLIF(rtrim(center_classification_date), '') AS center_classification_date,
           NULLIF(rtrim(report_date), '') AS report_date,
           NULLIF(rtrim(classification), '') AS classification,
           NULLIF(rtrim(voluntary_mandated), '') AS voluntary_mandated,
           NULLIF(rtrim(initial_firm_notification), '') AS initial_firm_notification,
           NULLIF(rtrim(reason_for_recall), '') AS reason_for_recall,
           NULLIF(rtrim(distribution_pattern), '') AS distribution_pattern,
           NULLIF(rtrim(state), '') AS state,
           NULLIF(rtrim(country), '') AS country,
           NULLIF(rtrim(city), '') AS city,
           NULLIF(rtrim(postal_code), '') AS postal_code,
           NULLIF(rtrim(address_1), '') AS address_1,
           NULLIF(rtrim(address_2), '') AS address_2,
           NULLIF(rtrim(recalling_firm), '') AS recalling_firm,
           NULLIF(rtrim(product_description), '') AS product_description,
           NULLIF(rtrim(product_quantity), '') AS product_quantity,
           NULLIF(rtrim(product_type), '') AS product_type,
           NULLIF(rtrim(code_info), '') AS code_info,
           NULLIF(rtrim(more_code_info), '') AS more_code_info,
           page_id, ordinal_results, batch
    FROM {records}
) t
JOIN fetch_windows w ON t.batch = w.batch AND w.active
WHERE t.status = 'Terminated'
  AND (lower(t.distribution_pattern) LIKE '%nc%'
       OR lower(t.distribution_pattern) LIKE '%nation%'
       OR lower(t.distribution_pattern) LIKE '%domestic%'
       OR lower(t.distribution_pattern) LIKE '%north%carolina%')
  AND CASE WHEN regexp_full_match(t.recall_initiation_date, '[0-9]{8}')
           THEN CAST(try_strptime(t.recall_initiation_date, '%Y%m%d') AS DATE) END
      BETWEEN w.window_start AND w.window_end
