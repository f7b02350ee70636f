-- Four category indexes, then the seven scaled slots.
WITH train AS (SELECT * FROM (SELECT id, bathrooms, bedrooms, security_deposit, cleaning_fee, extra_people, number_of_reviews, review_scores_rating, room_type, host_is_superhost, cancellation_policy, instant_bookable, price FROM listings WHERE bathrooms IS NOT NULL AND bedrooms IS NOT NULL AND security_deposit IS NOT NULL AND cleaning_fee IS NOT NULL AND extra_people IS NOT NULL AND number_of_reviews IS NOT NULL AND review_scores_rating IS NOT NULL AND room_type IS NOT NULL AND host_is_superhost IS NOT NULL AND cancellation_policy IS NOT NULL AND instant_bookable IS NOT NULL AND price IS NOT NULL) c WHERE (CAST('0x' || substr(md5('42:' || id), 1, 8) AS BIGINT) % 10000) < 7000),
labels AS (
  SELECT 'room_type' AS "column", room_type AS label FROM train
  UNION ALL SELECT 'host_is_superhost' AS "column", CAST(host_is_superhost AS VARCHAR) AS label FROM train
  UNION ALL SELECT 'cancellation_policy' AS "column", cancellation_policy AS label FROM train
  UNION ALL SELECT 'instant_bookable' AS "column", CAST(instant_bookable AS VARCHAR) AS label FROM train
),
vocab AS (
  SELECT "column", label, count(*) AS n,
         CAST(row_number() OVER (PARTITION BY "column" ORDER BY count(*) DESC, label) - 1 AS INTEGER) AS index
  FROM labels WHERE label IS NOT NULL GROUP BY "column", label
),
flagged AS (SELECT *, (CAST('0x' || substr(md5('42:' || id), 1, 8) AS BIGINT) % 10000) < 7000 AS is_training FROM (SELECT id, bathrooms, bedrooms, security_deposit, cleaning_fee, extra_people, number_of_reviews, review_scores_rating, room_type, host_is_superhost, cancellation_policy, instant_bookable, price FROM listings WHERE bathrooms IS NOT NULL AND bedrooms IS NOT NULL AND security_deposit IS NOT NULL AND cleaning_fee IS NOT NULL AND extra_people IS NOT NULL AND number_of_reviews IS NOT NULL AND review_scores_rating IS NOT NULL AND room_type IS NOT NULL AND host_is_superhost IS NOT NULL AND cancellation_policy IS NOT NULL AND instant_bookable IS NOT NULL AND price IS NOT NULL) c),
s AS (SELECT stddev_samp(CAST(bathrooms AS DOUBLE)) AS sd_bathrooms, stddev_samp(CAST(bedrooms AS DOUBLE)) AS sd_bedrooms, stddev_samp(CAST(security_deposit AS DOUBLE)) AS sd_security_deposit, stddev_samp(CAST(cleaning_fee AS DOUBLE)) AS sd_cleaning_fee, stddev_samp(CAST(extra_people AS DOUBLE)) AS sd_extra_people, stddev_samp(CAST(number_of_reviews AS DOUBLE)) AS sd_number_of_reviews, stddev_samp(CAST(review_scores_rating AS DOUBLE)) AS sd_review_scores_rating FROM train),
features AS (
  SELECT f.id, f.is_training,
         coalesce((SELECT CAST(index AS DOUBLE) FROM vocab v WHERE v."column" = 'room_type' AND v.label = f.room_type), (SELECT CAST(count(*) AS DOUBLE) FROM vocab v WHERE v."column" = 'room_type')) AS room_type_index,
         coalesce((SELECT CAST(index AS DOUBLE) FROM vocab v WHERE v."column" = 'host_is_superhost' AND v.label = CAST(f.host_is_superhost AS VARCHAR)), (SELECT CAST(count(*) AS DOUBLE) FROM vocab v WHERE v."column" = 'host_is_superhost')) AS host_is_superhost_index,
         coalesce((SELECT CAST(index AS DOUBLE) FROM vocab v WHERE v."column" = 'cancellation_policy' AND v.label = f.cancellation_policy), (SELECT CAST(count(*) AS DOUBLE) FROM vocab v WHERE v."column" = 'cancellation_policy')) AS cancellation_policy_index,
         coalesce((SELECT CAST(index AS DOUBLE) FROM vocab v WHERE v."column" = 'instant_bookable' AND v.label = CAST(f.instant_bookable AS VARCHAR)), (SELECT CAST(count(*) AS DOUBLE) FROM vocab v WHERE v."column" = 'instant_bookable')) AS instant_bookable_index,
         [CASE WHEN s.sd_bathrooms IS NULL OR s.sd_bathrooms = 0 THEN 0.0 ELSE CAST(f.bathrooms AS DOUBLE) / s.sd_bathrooms END, CASE WHEN s.sd_bedrooms IS NULL OR s.sd_bedrooms = 0 THEN 0.0 ELSE CAST(f.bedrooms AS DOUBLE) / s.sd_bedrooms END, CASE WHEN s.sd_security_deposit IS NULL OR s.sd_security_deposit = 0 THEN 0.0 ELSE CAST(f.security_deposit AS DOUBLE) / s.sd_security_deposit END, CASE WHEN s.sd_cleaning_fee IS NULL OR s.sd_cleaning_fee = 0 THEN 0.0 ELSE CAST(f.cleaning_fee AS DOUBLE) / s.sd_cleaning_fee END, CASE WHEN s.sd_extra_people IS NULL OR s.sd_extra_people = 0 THEN 0.0 ELSE CAST(f.extra_people AS DOUBLE) / s.sd_extra_people END, CASE WHEN s.sd_number_of_reviews IS NULL OR s.sd_number_of_reviews = 0 THEN 0.0 ELSE CAST(f.number_of_reviews AS DOUBLE) / s.sd_number_of_reviews END, CASE WHEN s.sd_review_scores_rating IS NULL OR s.sd_review_scores_rating = 0 THEN 0.0 ELSE CAST(f.review_scores_rating AS DOUBLE) / s.sd_review_scores_rating END] AS scaled_continuous_features
  FROM flagged f, s
)
SELECT id, is_training,
       list_concat([room_type_index, host_is_superhost_index, cancellation_policy_index, instant_bookable_index], scaled_continuous_features) AS features
FROM features
