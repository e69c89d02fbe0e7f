SELECT reason_for_recall,
       CASE WHEN reason_for_recall IS NULL THEN NULL
            WHEN regexp_matches(reason_for_recall || ' ', 'may|potential|...caution|risk|possible', 'is') THEN 'Precaution'
            WHEN regexp_matches(reason_for_recall || ' ', 'sanita|wash|uncook|raw|gmp|pasteur|process|prepared', 'is') THEN 'Unprepared'
            WHEN regexp_matches(reason_for_recall || ' ', 'lister|mon(ella|o)|hep\s|bacter|coli|spora|mold|yeast|bacillu|staph|pseudom|botu|pathog', 'is') THEN 'Microbe'
            WHEN regexp_matches(reason_for_recall || ' ', 'declare|allerg|gluten|label|content|statement|list(ed|s|ing)', 'is') THEN 'Mislabelled'
            WHEN regexp_matches(reason_for_recall || ' ', 'foreign|material|rock|object|metal|glass|plastic|fragment|icide|lead|arsenic|nsect', 'is') THEN 'Contaminant'
            ELSE 'Other' END AS general_reason
FROM (SELECT DISTINCT NULLIF(rtrim(reason_for_recall), '') AS reason_for_recall FROM recall_records) r
