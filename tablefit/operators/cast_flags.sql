-- The two flag columns as booleans: 0 false, any other number true.
SELECT id, name, price, bedrooms, bathrooms, room_type, square_feet, CASE WHEN host_is_superhost IS NULL THEN NULL ELSE host_is_superhost <> 0 END AS host_is_superhost, state, cancellation_policy, security_deposit, cleaning_fee, extra_people, number_of_reviews, price_per_bedroom, review_scores_rating, CASE WHEN instant_bookable IS NULL THEN NULL ELSE instant_bookable <> 0 END AS instant_bookable FROM listings
