SELECT * FROM raw_connections
