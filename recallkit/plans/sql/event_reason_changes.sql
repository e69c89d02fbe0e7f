-- Events whose surviving reason or duration differs between the event table
-- built from the flattened records and the one built from the records and the
-- JSON pages together; events present in one table only are added or removed.
WITH j AS (
    SELECT coalesce(b.event_id, a.event_id) AS event_id,
           b.event_id IS NOT NULL AS in_before,
           a.event_id IS NOT NULL AS in_after,
           b.reason_for_recall AS reason_for_recall_before, a.reason_for_recall AS reason_for_recall_after,
           b.days AS days_before, a.days AS days_after,
           b.recall_number AS recall_number_before, a.recall_number AS recall_number_after,
           b.general_reason AS general_reason_before, a.general_reason AS general_reason_after
    FROM {event_table} b
    FULL OUTER JOIN {event_table_all} a ON b.event_id = a.event_id
),
c AS (
    SELECT *,
           CASE WHEN NOT in_before THEN 'added'
                WHEN NOT in_after THEN 'removed'
                ELSE NULLIF(concat_ws(' and ',
                    CASE WHEN reason_for_recall_before IS DISTINCT FROM reason_for_recall_after THEN 'reason' END,
                    CASE WHEN days_before IS DISTINCT FROM days_after THEN 'days' END), '') END AS change
    FROM j
)
SELECT event_id, change, reason_for_recall_before, reason_for_recall_after, days_before, days_after,
       recall_number_before, recall_number_after, general_reason_before, general_reason_after
FROM c
WHERE change IS NOT NULL
