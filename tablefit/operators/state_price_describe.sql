-- Per state over filtered rows: rows, mean, sample deviation, min and max price.
SELECT state, count(*) AS n, avg(price) AS mean, stddev_samp(price) AS stddev,
       min(price) AS min, max(price) AS max
FROM listings
WHERE price >= 50 AND price <= 750 AND bathrooms > 0
GROUP BY state
