-- Rows, nulls and NaN values of every listings column.
SELECT 'id' AS "column", 1 AS position, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM listings
UNION ALL
SELECT 'name' AS "column", 2 AS position, count(*) AS rows, count(*) FILTER (WHERE name IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM listings
UNION ALL
SELECT 'price' AS "column", 3 AS position, count(*) AS rows, count(*) FILTER (WHERE price IS NULL) AS nulls, count(*) FILTER (WHERE isnan(price)) AS nans FROM listings
UNION ALL
SELECT 'bedrooms' AS "column", 4 AS position, count(*) AS rows, count(*) FILTER (WHERE bedrooms IS NULL) AS nulls, count(*) FILTER (WHERE isnan(bedrooms)) AS nans FROM listings
UNION ALL
SELECT 'bathrooms' AS "column", 5 AS position, count(*) AS rows, count(*) FILTER (WHERE bathrooms IS NULL) AS nulls, count(*) FILTER (WHERE isnan(bathrooms)) AS nans FROM listings
UNION ALL
SELECT 'room_type' AS "column", 6 AS position, count(*) AS rows, count(*) FILTER (WHERE room_type IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM listings
UNION ALL
SELECT 'square_feet' AS "column", 7 AS position, count(*) AS rows, count(*) FILTER (WHERE square_feet IS NULL) AS nulls, count(*) FILTER (WHERE isnan(square_feet)) AS nans FROM listings
UNION ALL
SELECT 'host_is_superhost' AS "column", 8 AS position, count(*) AS rows, count(*) FILTER (WHERE host_is_superhost IS NULL) AS nulls, count(*) FILTER (WHERE isnan(host_is_superhost)) AS nans FROM listings
UNION ALL
SELECT 'state' AS "column", 9 AS position, count(*) AS rows, count(*) FILTER (WHERE state IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM listings
UNION ALL
SELECT 'cancellation_policy' AS "column", 10 AS position, count(*) AS rows, count(*) FILTER (WHERE cancellation_policy IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM listings
UNION ALL
SELECT 'security_deposit' AS "column", 11 AS position, count(*) AS rows, count(*) FILTER (WHERE security_deposit IS NULL) AS nulls, count(*) FILTER (WHERE isnan(security_deposit)) AS nans FROM listings
UNION ALL
SELECT 'cleaning_fee' AS "column", 12 AS position, count(*) AS rows, count(*) FILTER (WHERE cleaning_fee IS NULL) AS nulls, count(*) FILTER (WHERE isnan(cleaning_fee)) AS nans FROM listings
UNION ALL
SELECT 'extra_people' AS "column", 13 AS position, count(*) AS rows, count(*) FILTER (WHERE extra_people IS NULL) AS nulls, count(*) FILTER (WHERE isnan(extra_people)) AS nans FROM listings
UNION ALL
SELECT 'number_of_reviews' AS "column", 14 AS position, count(*) AS rows, count(*) FILTER (WHERE number_of_reviews IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM listings
UNION ALL
SELECT 'price_per_bedroom' AS "column", 15 AS position, count(*) AS rows, count(*) FILTER (WHERE price_per_bedroom IS NULL) AS nulls, count(*) FILTER (WHERE isnan(price_per_bedroom)) AS nans FROM listings
UNION ALL
SELECT 'review_scores_rating' AS "column", 16 AS position, count(*) AS rows, count(*) FILTER (WHERE review_scores_rating IS NULL) AS nulls, count(*) FILTER (WHERE isnan(review_scores_rating)) AS nans FROM listings
UNION ALL
SELECT 'instant_bookable' AS "column", 17 AS position, count(*) AS rows, count(*) FILTER (WHERE instant_bookable IS NULL) AS nulls, count(*) FILTER (WHERE isnan(instant_bookable)) AS nans FROM listings
