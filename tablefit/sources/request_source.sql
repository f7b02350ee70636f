-- Every request delivery under the scoring schema.
SELECT request_id, received_at, bedrooms, bathrooms, room_type, host_is_superhost, cancellation_policy, security_deposit, cleaning_fee, extra_people, number_of_reviews, review_scores_rating, instant_bookable FROM price_requests
