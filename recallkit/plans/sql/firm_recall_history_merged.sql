WITH named AS (
    SELECT *, NULLIF(trim(regexp_replace(lower(recalling_firm), '[ \t\r\n]+', ' ', 'g')), '') AS firm
    FROM {event_table} e
), years AS (
    SELECT firm, date1year, count(*) AS events,
           count(*) FILTER (WHERE classification = 'Class I') AS class_1_events,
           COALESCE(list_sort(list(DISTINCT classification) FILTER (WHERE classification IS NOT NULL)), []) AS classes,
           CAST(median(days) AS DOUBLE) AS median_days
    FROM named GROUP BY firm, date1year
)
SELECT *, CAST(sum(events) OVER (PARTITION BY firm) AS BIGINT) AS total_events,
       CAST(sum(class_1_events) OVER (PARTITION BY firm) AS BIGINT) AS total_class_1_events
FROM years
