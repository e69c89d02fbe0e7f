WITH named AS (
    SELECT NULLIF(trim(regexp_replace(lower(recalling_firm), '[ \t\r\n]+', ' ', 'g')), '') AS firm, date1, classification, general_reason
    FROM {event_table} e
), marked AS (
    SELECT *, CASE WHEN date1 - lag(date1) OVER (PARTITION BY firm ORDER BY date1) <= 30 THEN 0 ELSE 1 END AS opens
    FROM named WHERE firm IS NOT NULL
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY firm ORDER BY date1 ROWS UNBOUNDED PRECEDING) AS episode FROM marked
), found AS (
    SELECT firm, CAST(episode AS INTEGER) AS episode, min(date1) AS first_start, max(date1) AS last_start, count(*) AS events,
           count(*) FILTER (WHERE classification = 'Class I') AS class_1_events, list_sort(list(DISTINCT general_reason)) AS reasons
    FROM numbered GROUP BY firm, episode
)
SELECT *, first_start - lag(last_start) OVER (PARTITION BY firm ORDER BY episode) AS gap_days FROM found
