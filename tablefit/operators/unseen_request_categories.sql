-- Request labels outside the training vocabulary.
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
pairs AS (
  SELECT request_id, 'room_type' AS "column", room_type AS label FROM price_requests
  UNION ALL SELECT request_id, 'host_is_superhost' AS "column", CAST(host_is_superhost AS VARCHAR) AS label FROM price_requests
  UNION ALL SELECT request_id, 'cancellation_policy' AS "column", cancellation_policy AS label FROM price_requests
  UNION ALL SELECT request_id, 'instant_bookable' AS "column", CAST(instant_bookable AS VARCHAR) AS label FROM price_requests
)
SELECT p."column", p.label, count(*) AS deliveries, count(DISTINCT request_id) AS requests
FROM pairs p
WHERE p.label IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM vocab v WHERE v."column" = p."column" AND v.label = p.label)
GROUP BY p."column", p.label
