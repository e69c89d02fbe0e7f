SELECT * FROM {event_table_all} e
