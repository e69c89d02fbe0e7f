-- One row per event: the first complete selected record by
-- (batch, start date, recall number, page, position), with derived columns.
SELECT event_id, recall_number, status, recall_initiation_date, termination_date,
       center_classification_date, classification,
       array_to_string(list_transform(range(1, length(vm) + 1), lambda i:
           CASE WHEN i = 1 OR substr(vm, i - 1, 1) IN (' ', chr(9), '/', '-', '(', '.')
                THEN upper(substr(vm, i, 1)) ELSE substr(vm, i, 1) END), '') AS voluntary_mandated,
       CASE WHEN initial_firm_notification = 'Two or more of the following: Email, Fax, Letter, Press Release, Telephone, Visit'
            THEN 'Two or more' ELSE initial_firm_notification END AS initial_firm_notification,
       reason_for_recall, distribution_pattern, state, country, recalling_firm, product_description,
       product_quantity, product_type,
       substr(recall_initiation_date, 1, 4) AS date1year,
       d1 AS date1,
       d4 AS date4,
       CASE WHEN state IS NULL THEN NULL
            WHEN state IN ('NM', 'TX') THEN 'Rio Grande Colonias'
            WHEN state IN ('AK', 'HI', 'PR') THEN 'Islands & Remote Areas'
            WHEN state IN ('ND', 'SD', 'MN') THEN 'North Central'
            WHEN state IN ('CA', 'NV', 'AZ', 'UT') THEN 'Southwest'
            WHEN state IN ('WI', 'IL', 'IN', 'MI') THEN 'Great Lakes Midwest'
            WHEN state IN ('AR', 'LA', 'MS', 'AL') THEN 'Delta'
            WHEN state IN ('TN', 'KY', 'WV', 'OH') THEN 'Appalachia'
            WHEN state IN ('NE', 'KS', 'OK', 'MO', 'IA') THEN 'Heartland'
            WHEN state IN ('VA', 'NC', 'SC', 'GA', 'FL') THEN 'Southeast'
            WHEN state IN ('WA', 'OR', 'ID', 'MT', 'WY', 'CO') THEN 'Northwest & Rocky Mountain'
            WHEN state IN ('MD', 'DE', 'PA', 'NJ', 'NY', 'CT', 'RI', 'MA', 'NH', 'VT', 'ME') THEN 'Northeast'
            ELSE 'International' END AS usda_region,
       CAST(date_diff('day', d1, d4) AS BIGINT) AS days,
       CASE WHEN reason_for_recall IS NULL THEN NULL
            WHEN regexp_matches(reason_for_recall || ' ', 'may|potential|...caution|risk|possible', 'is') THEN 'Precaution'
            WHEN regexp_matches(reason_for_recall || ' ', 'sanita|wash|uncook|raw|gmp|pasteur|process|prepared', 'is') THEN 'Unprepared'
            WHEN regexp_matches(reason_for_recall || ' ', 'lister|mon(ella|o)|hep\s|bacter|coli|spora|mold|yeast|bacillu|staph|pseudom|botu|pathog', 'is') THEN 'Microbe'
            WHEN regexp_matches(reason_for_recall || ' ', 'declare|allerg|gluten|label|content|statement|list(ed|s|ing)', 'is') THEN 'Mislabelled'
            WHEN regexp_matches(reason_for_recall || ' ', 'foreign|material|rock|object|metal|glass|plastic|fragment|icide|lead|arsenic|nsect', 'is') THEN 'Contaminant'
            ELSE 'Other' END AS general_reason
FROM (
    SELECT *, lower(voluntary_mandated) AS vm,
           CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}')
                THEN CAST(try_strptime(recall_initiation_date, '%Y%m%d') AS DATE) END AS d1,
           CASE WHEN regexp_full_match(termination_date, '[0-9]{8}')
                THEN CAST(try_strptime(termination_date, '%Y%m%d') AS DATE) END AS d4
    FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id
                  ORDER BY ds, recall_initiation_date, recall_number, page_id, ordinal_results) AS rn
        FROM {complete} c
    ) r
    WHERE rn = 1
) s
