SELECT * FROM connection_info
