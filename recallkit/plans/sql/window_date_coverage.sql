-- Per fetch window: raw records by where their start date falls against the
-- window, and the first and last selected start dates with the days left
-- uncovered at each end of the window.
WITH r AS (
    SELECT batch, NULLIF(rtrim(recall_initiation_date), '') AS s FROM recall_records
),
rd AS (
    SELECT batch, CASE WHEN regexp_full_match(s, '[0-9]{8}') THEN CAST(try_strptime(s, '%Y%m%d') AS DATE) END AS d
    FROM r
),
raw AS (
    SELECT rd.batch,
           count(*) AS records,
           count(*) FILTER (WHERE d IS NULL) AS undated,
           count(*) FILTER (WHERE d < w.window_start) AS before_window,
           count(*) FILTER (WHERE d BETWEEN w.window_start AND w.window_end) AS inside_window,
           count(*) FILTER (WHERE d > w.window_end) AS after_window,
           min(d) AS first_start,
           max(d) AS last_start
    FROM rd LEFT JOIN fetch_windows w ON rd.batch = w.batch
    GROUP BY rd.batch
),
sel AS (
    SELECT ds, count(*) AS selected,
           min(CAST(strptime(recall_initiation_date, '%Y%m%d') AS DATE)) AS first_selected,
           max(CAST(strptime(recall_initiation_date, '%Y%m%d') AS DATE)) AS last_selected
    FROM {selected} s
    GROUP BY ds
)
SELECT w.batch, w.window_start, w.window_end, w.active,
       CAST(coalesce(raw.records, 0) AS BIGINT) AS records,
       CAST(coalesce(raw.undated, 0) AS BIGINT) AS undated,
       CAST(coalesce(raw.before_window, 0) AS BIGINT) AS before_window,
       CAST(coalesce(raw.inside_window, 0) AS BIGINT) AS inside_window,
       CAST(coalesce(raw.after_window, 0) AS BIGINT) AS after_window,
       raw.first_start, raw.last_start,
       CAST(coalesce(sel.selected, 0) AS BIGINT) AS selected,
       sel.first_selected, sel.last_selected,
       CAST(date_diff('day', w.window_start, sel.first_selected) AS BIGINT) AS days_before_first,
       CAST(date_diff('day', sel.last_selected, w.window_end) AS BIGINT) AS days_after_last
FROM fetch_windows w
LEFT JOIN raw ON raw.batch = w.batch
LEFT JOIN sel ON sel.ds = w.batch
