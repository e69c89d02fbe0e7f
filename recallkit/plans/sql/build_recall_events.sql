SELECT * FROM {event_table} e
