SELECT CAST(position AS INTEGER) AS position, variable, type, kind, label, (SELECT CAST(count(*) AS BIGINT) FROM {event_table} e) AS rows
FROM (VALUES
        (1, 'center_classification_date', 'string', 'Character', 'date of the hazard classification'),
        (2, 'classification', 'string', 'Character', 'hazard class, from I (most serious) to III'),
        (3, 'country', 'string', 'Character', 'country of the firm'),
        (4, 'date1', 'date', 'Date', 'recall_initiation_date'),
        (5, 'date1year', 'string', 'Character', 'year in which the recall began'),
        (6, 'date4', 'date', 'Date', 'recall_termination_date'),
        (7, 'days', 'bigint', 'Numeric', 'days from start date to end date of the recall'),
        (8, 'distribution_pattern', 'string', 'Character', 'where the product was sold'),
        (9, 'event_id', 'string', 'Character', 'number of the recall event'),
        (10, 'general_reason', 'string', 'Character', 'reason group, by keywords'),
        (11, 'initial_firm_notification', 'string', 'Character', 'how the firm first told its customers'),
        (12, 'product_description', 'string', 'Character', 'what the product is'),
        (13, 'product_quantity', 'string', 'Character', 'how much of the product was recalled'),
        (14, 'product_type', 'string', 'Character', 'kind of product'),
        (15, 'reason_for_recall', 'string', 'Character', 'why the product was recalled, in the firm''s words'),
        (16, 'recall_initiation_date', 'string', 'Character', 'date on which the recall began, as delivered'),
        (17, 'recall_number', 'string', 'Character', 'number of the product record'),
        (18, 'recalling_firm', 'string', 'Character', 'firm that recalls the product'),
        (19, 'state', 'string', 'Character', 'state or province of the firm'),
        (20, 'status', 'string', 'Character', 'state of the recall'),
        (21, 'termination_date', 'string', 'Character', 'date on which the recall ended, as delivered'),
        (22, 'usda_region', 'string', 'Character', 'USDA region of the firm''s state'),
        (23, 'voluntary_mandated', 'string', 'Character', 'who started the recall')
) t(position, variable, type, kind, label)
