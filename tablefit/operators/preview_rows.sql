-- The first 20 filtered rows by id, then every other column; nulls first.
SELECT CAST(row_number() OVER (ORDER BY id ASC NULLS FIRST, name ASC NULLS FIRST, price ASC NULLS FIRST, bedrooms ASC NULLS FIRST, bathrooms ASC NULLS FIRST, room_type ASC NULLS FIRST, square_feet ASC NULLS FIRST, host_is_superhost ASC NULLS FIRST, state ASC NULLS FIRST, cancellation_policy ASC NULLS FIRST, security_deposit ASC NULLS FIRST, cleaning_fee ASC NULLS FIRST, extra_people ASC NULLS FIRST, number_of_reviews ASC NULLS FIRST, price_per_bedroom ASC NULLS FIRST, review_scores_rating ASC NULLS FIRST, instant_bookable ASC NULLS FIRST) AS INTEGER) AS position, *
FROM (SELECT * FROM listings WHERE price >= 50 AND price <= 750 AND bathrooms > 0 ORDER BY id ASC NULLS FIRST, name ASC NULLS FIRST, price ASC NULLS FIRST, bedrooms ASC NULLS FIRST, bathrooms ASC NULLS FIRST, room_type ASC NULLS FIRST, square_feet ASC NULLS FIRST, host_is_superhost ASC NULLS FIRST, state ASC NULLS FIRST, cancellation_policy ASC NULLS FIRST, security_deposit ASC NULLS FIRST, cleaning_fee ASC NULLS FIRST, extra_people ASC NULLS FIRST, number_of_reviews ASC NULLS FIRST, price_per_bedroom ASC NULLS FIRST, review_scores_rating ASC NULLS FIRST, instant_bookable ASC NULLS FIRST LIMIT 20) top
