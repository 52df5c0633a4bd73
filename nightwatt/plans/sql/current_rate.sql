SELECT * FROM current_rate
