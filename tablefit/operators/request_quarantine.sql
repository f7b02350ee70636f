-- Deliveries the model cannot score, with reason and first failing input.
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
assessed AS (
  SELECT r.*,
         CASE WHEN (bedrooms IS NULL OR isnan(bedrooms)) THEN 'bedrooms' WHEN (bathrooms IS NULL OR isnan(bathrooms)) THEN 'bathrooms' WHEN room_type IS NULL THEN 'room_type' WHEN (host_is_superhost IS NULL OR isnan(host_is_superhost)) THEN 'host_is_superhost' WHEN cancellation_policy IS NULL THEN 'cancellation_policy' WHEN (security_deposit IS NULL OR isnan(security_deposit)) THEN 'security_deposit' WHEN (cleaning_fee IS NULL OR isnan(cleaning_fee)) THEN 'cleaning_fee' WHEN (extra_people IS NULL OR isnan(extra_people)) THEN 'extra_people' WHEN (number_of_reviews IS NULL OR isnan(number_of_reviews)) THEN 'number_of_reviews' WHEN (review_scores_rating IS NULL OR isnan(review_scores_rating)) THEN 'review_scores_rating' WHEN (instant_bookable IS NULL OR isnan(instant_bookable)) THEN 'instant_bookable' END AS first_missing,
         CASE WHEN room_type NOT IN (SELECT label FROM vocab WHERE "column" = 'room_type') THEN 'room_type' WHEN CAST(host_is_superhost AS VARCHAR) NOT IN (SELECT label FROM vocab WHERE "column" = 'host_is_superhost') THEN 'host_is_superhost' WHEN cancellation_policy NOT IN (SELECT label FROM vocab WHERE "column" = 'cancellation_policy') THEN 'cancellation_policy' WHEN CAST(instant_bookable AS VARCHAR) NOT IN (SELECT label FROM vocab WHERE "column" = 'instant_bookable') THEN 'instant_bookable' END AS first_unseen
  FROM price_requests r
)
SELECT request_id, received_at,
       CASE WHEN first_missing IS NOT NULL THEN 'missing' ELSE 'unseen' END AS reason,
       coalesce(first_missing, first_unseen) AS "column"
FROM assessed
WHERE first_missing IS NOT NULL OR first_unseen IS NOT NULL
