-- Sample standard deviation of each continuous slot over training rows.
WITH train AS (SELECT * FROM (SELECT id, bathrooms, bedrooms, security_deposit, cleaning_fee, extra_people, number_of_reviews, review_scores_rating, room_type, host_is_superhost, cancellation_policy, instant_bookable, price FROM listings WHERE bathrooms IS NOT NULL AND bedrooms IS NOT NULL AND security_deposit IS NOT NULL AND cleaning_fee IS NOT NULL AND extra_people IS NOT NULL AND number_of_reviews IS NOT NULL AND review_scores_rating IS NOT NULL AND room_type IS NOT NULL AND host_is_superhost IS NOT NULL AND cancellation_policy IS NOT NULL AND instant_bookable IS NOT NULL AND price IS NOT NULL) c WHERE (CAST('0x' || substr(md5('42:' || id), 1, 8) AS BIGINT) % 10000) < 7000)
SELECT 0 AS position, 'bathrooms' AS "column", count(*) AS rows, stddev_samp(CAST(bathrooms AS DOUBLE)) AS stddev FROM train
UNION ALL
SELECT 1 AS position, 'bedrooms' AS "column", count(*) AS rows, stddev_samp(CAST(bedrooms AS DOUBLE)) AS stddev FROM train
UNION ALL
SELECT 2 AS position, 'security_deposit' AS "column", count(*) AS rows, stddev_samp(CAST(security_deposit AS DOUBLE)) AS stddev FROM train
UNION ALL
SELECT 3 AS position, 'cleaning_fee' AS "column", count(*) AS rows, stddev_samp(CAST(cleaning_fee AS DOUBLE)) AS stddev FROM train
UNION ALL
SELECT 4 AS position, 'extra_people' AS "column", count(*) AS rows, stddev_samp(CAST(extra_people AS DOUBLE)) AS stddev FROM train
UNION ALL
SELECT 5 AS position, 'number_of_reviews' AS "column", count(*) AS rows, stddev_samp(CAST(number_of_reviews AS DOUBLE)) AS stddev FROM train
UNION ALL
SELECT 6 AS position, 'review_scores_rating' AS "column", count(*) AS rows, stddev_samp(CAST(review_scores_rating AS DOUBLE)) AS stddev FROM train
