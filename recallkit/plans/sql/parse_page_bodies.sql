SELECT * FROM {parsed_pages} p
