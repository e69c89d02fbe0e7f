-- Selected records with every required field present.
SELECT * FROM {selected} s
WHERE reason_for_recall IS NOT NULL AND distribution_pattern IS NOT NULL AND state IS NOT NULL
  AND country IS NOT NULL AND classification IS NOT NULL AND event_id IS NOT NULL
  AND voluntary_mandated IS NOT NULL AND status IS NOT NULL AND recall_initiation_date IS NOT NULL
  AND termination_date IS NOT NULL AND initial_firm_notification IS NOT NULL
