-- Per export file: header check, line ending and counts of line kinds.
WITH l AS (SELECT file, line_no, line, regexp_replace(line, '\r$', '') AS t FROM listing_csv)
SELECT file,
       coalesce(bool_or(line_no = 1 AND t = 'id,name,price,bedrooms,bathrooms,room_type,square_feet,host_is_superhost,state,cancellation_policy,security_deposit,cleaning_fee,extra_people,number_of_reviews,price_per_bedroom,review_scores_rating,instant_bookable'), false) AS header_ok,
       bool_and(ends_with(line, chr(13))) AS crlf,
       count(*) AS lines,
       count(*) FILTER (WHERE line_no > 1 AND t = 'id,name,price,bedrooms,bathrooms,room_type,square_feet,host_is_superhost,state,cancellation_policy,security_deposit,cleaning_fee,extra_people,number_of_reviews,price_per_bedroom,review_scores_rating,instant_bookable') AS header_repeats,
       count(*) FILTER (WHERE t = '') AS blank_lines
FROM l
GROUP BY file
