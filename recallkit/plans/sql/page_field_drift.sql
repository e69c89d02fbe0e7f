WITH pages AS (
    SELECT page_id, CAST(json_extract(body, '$.results') AS JSON[]) AS recs
    FROM page_bodies
    WHERE json_valid(body) AND json_type(json_extract(body, '$.results')) = 'ARRAY'
      AND json_array_length(json_extract(body, '$.results')) > 0
),
keys AS (
    SELECT page_id, list(DISTINCT k) AS ks FROM (
        SELECT page_id, unnest(json_keys(rec)) AS k FROM (SELECT page_id, unnest(recs) AS rec FROM pages) r
    ) x GROUP BY page_id
),
known AS (
    SELECT ['recall_number', 'event_id', 'status', 'recall_initiation_date', 'termination_date',
            'center_classification_date', 'report_date', 'classification', 'voluntary_mandated',
            'initial_firm_notification', 'reason_for_recall', 'distribution_pattern', 'state', 'country',
            'city', 'postal_code', 'address_1', 'address_2', 'recalling_firm', 'product_description',
            'product_quantity', 'product_type', 'code_info', 'more_code_info'] AS kn
),
d AS (
    SELECT p.page_id, CAST(len(p.recs) AS BIGINT) AS records,
           list_sort(list_filter(kn, lambda x: NOT list_contains(coalesce(k.ks, []), x))) AS absent,
           list_sort(list_filter(coalesce(k.ks, []), lambda x: NOT list_contains(kn, x))) AS unknown
    FROM pages p LEFT JOIN keys k ON k.page_id = p.page_id, known
)
SELECT * FROM d WHERE len(absent) > 0 OR len(unknown) > 0
