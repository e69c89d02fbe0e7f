SELECT date1year, general_reason, count(*) AS n FROM {event_table} e GROUP BY ALL
