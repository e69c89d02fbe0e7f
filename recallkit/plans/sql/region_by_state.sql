SELECT state,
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
            ELSE 'International' END AS usda_region
FROM (SELECT DISTINCT NULLIF(rtrim(state), '') AS state FROM recall_records) s
