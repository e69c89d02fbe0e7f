SELECT event_id, upper(strftime(date1, '%d%b%Y')) AS date1_text, upper(strftime(date4, '%d%b%Y')) AS date4_text
FROM {event_table} e
