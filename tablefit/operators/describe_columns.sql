-- Count, mean, sample deviation, min and max of five columns over filtered rows.
WITH f AS (SELECT * FROM listings WHERE price >= 50 AND price <= 750 AND bathrooms > 0)
SELECT 'price' AS "column", 1 AS position, count(CAST(price AS DOUBLE)) AS count, avg(CAST(price AS DOUBLE)) AS mean, stddev_samp(CAST(price AS DOUBLE)) AS stddev, min(CAST(price AS DOUBLE)) AS min, max(CAST(price AS DOUBLE)) AS max FROM f
UNION ALL
SELECT 'bedrooms' AS "column", 2 AS position, count(CAST(bedrooms AS DOUBLE)) AS count, avg(CAST(bedrooms AS DOUBLE)) AS mean, stddev_samp(CAST(bedrooms AS DOUBLE)) AS stddev, min(CAST(bedrooms AS DOUBLE)) AS min, max(CAST(bedrooms AS DOUBLE)) AS max FROM f
UNION ALL
SELECT 'bathrooms' AS "column", 3 AS position, count(CAST(bathrooms AS DOUBLE)) AS count, avg(CAST(bathrooms AS DOUBLE)) AS mean, stddev_samp(CAST(bathrooms AS DOUBLE)) AS stddev, min(CAST(bathrooms AS DOUBLE)) AS min, max(CAST(bathrooms AS DOUBLE)) AS max FROM f
UNION ALL
SELECT 'number_of_reviews' AS "column", 4 AS position, count(CAST(number_of_reviews AS DOUBLE)) AS count, avg(CAST(number_of_reviews AS DOUBLE)) AS mean, stddev_samp(CAST(number_of_reviews AS DOUBLE)) AS stddev, min(CAST(number_of_reviews AS DOUBLE)) AS min, max(CAST(number_of_reviews AS DOUBLE)) AS max FROM f
UNION ALL
SELECT 'cleaning_fee' AS "column", 5 AS position, count(CAST(cleaning_fee AS DOUBLE)) AS count, avg(CAST(cleaning_fee AS DOUBLE)) AS mean, stddev_samp(CAST(cleaning_fee AS DOUBLE)) AS stddev, min(CAST(cleaning_fee AS DOUBLE)) AS min, max(CAST(cleaning_fee AS DOUBLE)) AS max FROM f
