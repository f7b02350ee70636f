-- Ids with at least two distinct rows: copies, versions and price range.
WITH versions AS (
  SELECT id, name, price, bedrooms, bathrooms, room_type, square_feet, host_is_superhost, state, cancellation_policy, security_deposit, cleaning_fee, extra_people, number_of_reviews, price_per_bedroom, review_scores_rating, instant_bookable, count(*) AS c FROM listings GROUP BY id, name, price, bedrooms, bathrooms, room_type, square_feet, host_is_superhost, state, cancellation_policy, security_deposit, cleaning_fee, extra_people, number_of_reviews, price_per_bedroom, review_scores_rating, instant_bookable
)
SELECT id, sum(c)::BIGINT AS copies, count(*) AS versions, min(price) AS min_price, max(price) AS max_price
FROM versions
GROUP BY id
HAVING count(*) >= 2
