SELECT * FROM rental_mart
