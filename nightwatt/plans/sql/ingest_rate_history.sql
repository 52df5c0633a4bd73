SELECT * FROM raw_rate_history
