-- Per recalling firm and start year: events, Class I events, the classes
-- seen, and the median duration; beside them the firm's totals over all years.
WITH fy AS (
    SELECT recalling_firm, date1year,
           CAST(count(*) AS BIGINT) AS events,
           CAST(count(*) FILTER (WHERE classification = 'Class I') AS BIGINT) AS class_i_events,
           string_agg(DISTINCT classification, ', ' ORDER BY classification) AS classes,
           CAST(count(days) AS BIGINT) AS n_days,
           CAST(median(days) AS DOUBLE) AS median_days
    FROM {event_table} e
    GROUP BY recalling_firm, date1year
)
SELECT recalling_firm, date1year, events, class_i_events, classes, n_days, median_days,
       CAST(sum(events) OVER (PARTITION BY recalling_firm) AS BIGINT) AS firm_events,
       CAST(count(*) OVER (PARTITION BY recalling_firm) AS BIGINT) AS firm_years,
       min(date1year) OVER (PARTITION BY recalling_firm) AS first_year,
       max(date1year) OVER (PARTITION BY recalling_firm) AS last_year
FROM fy
