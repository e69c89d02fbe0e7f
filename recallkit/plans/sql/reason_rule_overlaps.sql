WITH met AS (
    SELECT list_filter([
        CASE WHEN regexp_matches(reason_for_recall || ' ', 'may|potential|...caution|risk|possible', 'is') THEN 'Precaution' END,
        CASE WHEN regexp_matches(reason_for_recall || ' ', 'sanita|wash|uncook|raw|gmp|pasteur|process|prepared', 'is') THEN 'Unprepared' END,
        CASE WHEN regexp_matches(reason_for_recall || ' ', 'lister|mon(ella|o)|hep\s|bacter|coli|spora|mold|yeast|bacillu|staph|pseudom|botu|pathog', 'is') THEN 'Microbe' END,
        CASE WHEN regexp_matches(reason_for_recall || ' ', 'declare|allerg|gluten|label|content|statement|list(ed|s|ing)', 'is') THEN 'Mislabelled' END,
        CASE WHEN regexp_matches(reason_for_recall || ' ', 'foreign|material|rock|object|metal|glass|plastic|fragment|icide|lead|arsenic|nsect', 'is') THEN 'Contaminant' END
    ], lambda x: x IS NOT NULL) AS rules
    FROM {event_table} e
)
SELECT rules, COALESCE(rules[1], 'Other') AS general_reason, count(*) AS events FROM met GROUP BY rules
