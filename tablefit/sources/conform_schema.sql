-- Listings in the declared columns and types.
SELECT id, name, price, bedrooms, bathrooms, room_type, square_feet, host_is_superhost, state, cancellation_policy, security_deposit, cleaning_fee, extra_people, number_of_reviews, price_per_bedroom, review_scores_rating, instant_bookable FROM listings
