WITH m AS (
    SELECT ds, CAST((reason_for_recall IS NULL)::INT + (distribution_pattern IS NULL)::INT + (state IS NULL)::INT
           + (country IS NULL)::INT + (classification IS NULL)::INT + (event_id IS NULL)::INT
           + (voluntary_mandated IS NULL)::INT + (status IS NULL)::INT + (recall_initiation_date IS NULL)::INT
           + (termination_date IS NULL)::INT + (initial_firm_notification IS NULL)::INT AS INTEGER) AS n_missing
    FROM {selected} s
)
SELECT ds, n_missing, records, 100.0 * records / sum(records) OVER (PARTITION BY ds) AS share
FROM (SELECT ds, n_missing, count(*) AS records FROM m GROUP BY ALL) c
