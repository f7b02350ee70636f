-- Model columns of rows with no null model column.
SELECT id, bathrooms, bedrooms, security_deposit, cleaning_fee, extra_people, number_of_reviews, review_scores_rating, room_type, host_is_superhost, cancellation_policy, instant_bookable, price FROM listings WHERE bathrooms IS NOT NULL AND bedrooms IS NOT NULL AND security_deposit IS NOT NULL AND cleaning_fee IS NOT NULL AND extra_people IS NOT NULL AND number_of_reviews IS NOT NULL AND review_scores_rating IS NOT NULL AND room_type IS NOT NULL AND host_is_superhost IS NOT NULL AND cancellation_policy IS NOT NULL AND instant_bookable IS NOT NULL AND price IS NOT NULL
