SELECT * FROM {selected} s
