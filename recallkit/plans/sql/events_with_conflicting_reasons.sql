WITH c AS (SELECT * FROM {complete} c),
g AS (
    SELECT event_id, count(*) AS products, count(DISTINCT reason_for_recall) AS reasons,
           count(DISTINCT CASE
               WHEN regexp_matches(reason_for_recall || ' ', 'may|potential|...caution|risk|possible', 'is') THEN 'Precaution'
               WHEN regexp_matches(reason_for_recall || ' ', 'sanita|wash|uncook|raw|gmp|pasteur|process|prepared', 'is') THEN 'Unprepared'
               WHEN regexp_matches(reason_for_recall || ' ', 'lister|mon(ella|o)|hep\s|bacter|coli|spora|mold|yeast|bacillu|staph|pseudom|botu|pathog', 'is') THEN 'Microbe'
               WHEN regexp_matches(reason_for_recall || ' ', 'declare|allerg|gluten|label|content|statement|list(ed|s|ing)', 'is') THEN 'Mislabelled'
               WHEN regexp_matches(reason_for_recall || ' ', 'foreign|material|rock|object|metal|glass|plastic|fragment|icide|lead|arsenic|nsect', 'is') THEN 'Contaminant'
               ELSE 'Other' END) AS general_reasons
    FROM c GROUP BY event_id HAVING count(DISTINCT reason_for_recall) >= 2
)
SELECT g.event_id, g.products, g.reasons, g.general_reasons,
       e.reason_for_recall AS survivor_reason, e.general_reason AS survivor_general_reason
FROM g LEFT JOIN {event_table} e ON e.event_id = g.event_id
