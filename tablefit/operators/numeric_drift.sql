-- Mean and spread of each continuous input, training rows against requests.
WITH train AS (SELECT * FROM (SELECT id, bathrooms, bedrooms, security_deposit, cleaning_fee, extra_people, number_of_reviews, review_scores_rating, room_type, host_is_superhost, cancellation_policy, instant_bookable, price FROM listings WHERE bathrooms IS NOT NULL AND bedrooms IS NOT NULL AND security_deposit IS NOT NULL AND cleaning_fee IS NOT NULL AND extra_people IS NOT NULL AND number_of_reviews IS NOT NULL AND review_scores_rating IS NOT NULL AND room_type IS NOT NULL AND host_is_superhost IS NOT NULL AND cancellation_policy IS NOT NULL AND instant_bookable IS NOT NULL AND price IS NOT NULL) c WHERE (CAST('0x' || substr(md5('42:' || id), 1, 8) AS BIGINT) % 10000) < 7000),
req AS (SELECT * FROM price_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1)
SELECT "column", train_mean, train_stddev, request_rows, request_mean, request_stddev FROM (
SELECT 0 AS slot, 'bathrooms' AS "column",
       (SELECT avg(CAST(bathrooms AS DOUBLE)) FROM train) AS train_mean, (SELECT stddev_samp(CAST(bathrooms AS DOUBLE)) FROM train) AS train_stddev,
       count(CAST(bathrooms AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(bathrooms AS DOUBLE))) AS request_rows,
       avg(CAST(bathrooms AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(bathrooms AS DOUBLE))) AS request_mean,
       stddev_samp(CAST(bathrooms AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(bathrooms AS DOUBLE))) AS request_stddev
FROM req
UNION ALL
SELECT 1 AS slot, 'bedrooms' AS "column",
       (SELECT avg(CAST(bedrooms AS DOUBLE)) FROM train) AS train_mean, (SELECT stddev_samp(CAST(bedrooms AS DOUBLE)) FROM train) AS train_stddev,
       count(CAST(bedrooms AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(bedrooms AS DOUBLE))) AS request_rows,
       avg(CAST(bedrooms AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(bedrooms AS DOUBLE))) AS request_mean,
       stddev_samp(CAST(bedrooms AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(bedrooms AS DOUBLE))) AS request_stddev
FROM req
UNION ALL
SELECT 2 AS slot, 'security_deposit' AS "column",
       (SELECT avg(CAST(security_deposit AS DOUBLE)) FROM train) AS train_mean, (SELECT stddev_samp(CAST(security_deposit AS DOUBLE)) FROM train) AS train_stddev,
       count(CAST(security_deposit AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(security_deposit AS DOUBLE))) AS request_rows,
       avg(CAST(security_deposit AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(security_deposit AS DOUBLE))) AS request_mean,
       stddev_samp(CAST(security_deposit AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(security_deposit AS DOUBLE))) AS request_stddev
FROM req
UNION ALL
SELECT 3 AS slot, 'cleaning_fee' AS "column",
       (SELECT avg(CAST(cleaning_fee AS DOUBLE)) FROM train) AS train_mean, (SELECT stddev_samp(CAST(cleaning_fee AS DOUBLE)) FROM train) AS train_stddev,
       count(CAST(cleaning_fee AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(cleaning_fee AS DOUBLE))) AS request_rows,
       avg(CAST(cleaning_fee AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(cleaning_fee AS DOUBLE))) AS request_mean,
       stddev_samp(CAST(cleaning_fee AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(cleaning_fee AS DOUBLE))) AS request_stddev
FROM req
UNION ALL
SELECT 4 AS slot, 'extra_people' AS "column",
       (SELECT avg(CAST(extra_people AS DOUBLE)) FROM train) AS train_mean, (SELECT stddev_samp(CAST(extra_people AS DOUBLE)) FROM train) AS train_stddev,
       count(CAST(extra_people AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(extra_people AS DOUBLE))) AS request_rows,
       avg(CAST(extra_people AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(extra_people AS DOUBLE))) AS request_mean,
       stddev_samp(CAST(extra_people AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(extra_people AS DOUBLE))) AS request_stddev
FROM req
UNION ALL
SELECT 5 AS slot, 'number_of_reviews' AS "column",
       (SELECT avg(CAST(number_of_reviews AS DOUBLE)) FROM train) AS train_mean, (SELECT stddev_samp(CAST(number_of_reviews AS DOUBLE)) FROM train) AS train_stddev,
       count(CAST(number_of_reviews AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(number_of_reviews AS DOUBLE))) AS request_rows,
       avg(CAST(number_of_reviews AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(number_of_reviews AS DOUBLE))) AS request_mean,
       stddev_samp(CAST(number_of_reviews AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(number_of_reviews AS DOUBLE))) AS request_stddev
FROM req
UNION ALL
SELECT 6 AS slot, 'review_scores_rating' AS "column",
       (SELECT avg(CAST(review_scores_rating AS DOUBLE)) FROM train) AS train_mean, (SELECT stddev_samp(CAST(review_scores_rating AS DOUBLE)) FROM train) AS train_stddev,
       count(CAST(review_scores_rating AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(review_scores_rating AS DOUBLE))) AS request_rows,
       avg(CAST(review_scores_rating AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(review_scores_rating AS DOUBLE))) AS request_mean,
       stddev_samp(CAST(review_scores_rating AS DOUBLE)) FILTER (WHERE NOT isnan(CAST(review_scores_rating AS DOUBLE))) AS request_stddev
FROM req
) s ORDER BY slot
