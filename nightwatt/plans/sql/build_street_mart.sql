SELECT * FROM street_mart
