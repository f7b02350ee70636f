-- Rows with a plausible price and some bathrooms.
SELECT * FROM listings WHERE price >= 50 AND price <= 750 AND bathrooms > 0
