SELECT r.* EXCLUDE (page_id, ordinal_results, batch, fetched_at, copies), w.batch AS ds, r.batch AS received_batch
FROM {latest} r
JOIN fetch_windows w ON w.active
 AND CASE WHEN regexp_full_match(r.recall_initiation_date, '[0-9]{8}')
          THEN CAST(try_strptime(r.recall_initiation_date, '%Y%m%d') AS DATE) END BETWEEN w.window_start AND w.window_end
WHERE r.status = 'Terminated'
  AND (lower(r.distribution_pattern) LIKE '%nc%' OR lower(r.distribution_pattern) LIKE '%nation%'
       OR lower(r.distribution_pattern) LIKE '%domestic%' OR lower(r.distribution_pattern) LIKE '%north%carolina%')
