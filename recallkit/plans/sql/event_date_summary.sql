WITH s AS (
    SELECT 'date1' AS column_name, date_diff('day', DATE '1970-01-01', date1) AS d FROM {event_table} e
    UNION ALL SELECT 'date4', date_diff('day', DATE '1970-01-01', date4) FROM {event_table} e
)
SELECT column_name, CAST(count(d) AS BIGINT) AS n, CAST(count(*) - count(d) AS BIGINT) AS nmiss,
       DATE '1970-01-01' + CAST(min(d) AS INTEGER) AS min_date,
       DATE '1970-01-01' + CAST(max(d) AS INTEGER) AS max_date,
       DATE '1970-01-01' + CAST(floor(median(d)) AS INTEGER) AS median_date,
       CAST(max(d) - min(d) AS BIGINT) AS range_days
FROM s GROUP BY column_name
