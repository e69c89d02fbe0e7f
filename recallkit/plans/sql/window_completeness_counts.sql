WITH s AS (
    SELECT ds, count(*) AS selected,
           count(*) FILTER (WHERE reason_for_recall IS NOT NULL AND distribution_pattern IS NOT NULL AND state IS NOT NULL
               AND country IS NOT NULL AND classification IS NOT NULL AND event_id IS NOT NULL
               AND voluntary_mandated IS NOT NULL AND status IS NOT NULL AND recall_initiation_date IS NOT NULL
               AND termination_date IS NOT NULL AND initial_firm_notification IS NOT NULL) AS complete
    FROM {selected} s GROUP BY ds
),
surv AS (
    SELECT ds, count(*) AS survivors FROM (
        SELECT ds, row_number() OVER (PARTITION BY event_id
               ORDER BY ds, recall_initiation_date, recall_number, page_id, ordinal_results) AS rn
        FROM {complete} c
    ) r WHERE rn = 1 GROUP BY ds
)
SELECT w.batch, CAST(coalesce(s.selected, 0) AS BIGINT) AS selected, CAST(coalesce(s.complete, 0) AS BIGINT) AS complete,
       CAST(coalesce(s.selected - s.complete, 0) AS BIGINT) AS rejected, CAST(coalesce(v.survivors, 0) AS BIGINT) AS survivors
FROM fetch_windows w LEFT JOIN s ON s.ds = w.batch LEFT JOIN surv v ON v.ds = w.batch
WHERE w.active
