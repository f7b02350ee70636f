-- Held-out error of always predicting the mean training price.
WITH flagged AS (SELECT *, (CAST('0x' || substr(md5('42:' || id), 1, 8) AS BIGINT) % 10000) < 7000 AS is_training FROM (SELECT id, bathrooms, bedrooms, security_deposit, cleaning_fee, extra_people, number_of_reviews, review_scores_rating, room_type, host_is_superhost, cancellation_policy, instant_bookable, price FROM listings WHERE bathrooms IS NOT NULL AND bedrooms IS NOT NULL AND security_deposit IS NOT NULL AND cleaning_fee IS NOT NULL AND extra_people IS NOT NULL AND number_of_reviews IS NOT NULL AND review_scores_rating IS NOT NULL AND room_type IS NOT NULL AND host_is_superhost IS NOT NULL AND cancellation_policy IS NOT NULL AND instant_bookable IS NOT NULL AND price IS NOT NULL) c),
m AS (SELECT avg(price) AS train_mean FROM flagged WHERE is_training)
SELECT (SELECT count(*) FROM flagged WHERE is_training) AS train_rows,
       (SELECT count(*) FROM flagged WHERE NOT is_training) AS validation_rows,
       m.train_mean,
       sqrt(avg((f.price - m.train_mean) * (f.price - m.train_mean))) AS rmse
FROM flagged f, m
WHERE NOT f.is_training
GROUP BY m.train_mean
