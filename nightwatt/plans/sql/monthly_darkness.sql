SELECT * FROM monthly_darkness
