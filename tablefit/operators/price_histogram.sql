-- Rows per 50-dollar price bucket; null, NaN and infinite prices left out.
SELECT CAST(floor(price / 50) * 50 AS DOUBLE) AS bucket_low, count(*) AS n
FROM listings
WHERE price IS NOT NULL AND NOT isnan(price) AND NOT isinf(price)
GROUP BY 1
