-- The loaded listings table: every good export line once.
WITH l AS (
  SELECT file, line_no, line, regexp_replace(line, '\r$', '') AS t FROM listing_csv
),
s AS (
  SELECT *, regexp_matches(t, '^(?:"(?:[^"]|"")*"|[^",][^,]*|)(?:,(?:"(?:[^"]|"")*"|[^",][^,]*|)){16}$') AS shaped,
         regexp_matches(t, '^(?:"(?:[^"]|"")*"|[^",][^,]*|),(?:"(?:[^"]|"")*"|[^",][^,]*|),(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?Infinity|NaN|"(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?Infinity|NaN)"|""|),(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?Infinity|NaN|"(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?Infinity|NaN)"|""|),(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?Infinity|NaN|"(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?Infinity|NaN)"|""|),(?:"(?:[^"]|"")*"|[^",][^,]*|),(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?Infinity|NaN|"(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?Infinity|NaN)"|""|),(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?Infinity|NaN|"(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?Infinity|NaN)"|""|),(?:"(?:[^"]|"")*"|[^",][^,]*|),(?:"(?:[^"]|"")*"|[^",][^,]*|),(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?Infinity|NaN|"(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?Infinity|NaN)"|""|),(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?Infinity|NaN|"(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?Infinity|NaN)"|""|),(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?Infinity|NaN|"(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?Infinity|NaN)"|""|),(?:[+-]?[0-9]+|"(?:[+-]?[0-9]+)"|""|),(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?Infinity|NaN|"(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?Infinity|NaN)"|""|),(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?Infinity|NaN|"(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?Infinity|NaN)"|""|),(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?Infinity|NaN|"(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?Infinity|NaN)"|""|)$') AS typed,
         regexp_extract_all(',' || t, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw
  FROM l
  WHERE t <> '' AND t <> 'id,name,price,bedrooms,bathrooms,room_type,square_feet,host_is_superhost,state,cancellation_policy,security_deposit,cleaning_fee,extra_people,number_of_reviews,price_per_bedroom,review_scores_rating,instant_bookable'
),
v AS (
  SELECT file, line_no, line, shaped, typed, raw,
         CASE WHEN typed THEN CASE WHEN raw[1] = '' THEN NULL WHEN starts_with(raw[1], '"') THEN replace(raw[1][2:length(raw[1]) - 1], '""', '"') ELSE raw[1] END END AS id,
         CASE WHEN typed THEN CASE WHEN raw[2] = '' THEN NULL WHEN starts_with(raw[2], '"') THEN replace(raw[2][2:length(raw[2]) - 1], '""', '"') ELSE raw[2] END END AS name,
         CASE WHEN typed THEN TRY_CAST(trim(raw[3], '"') AS DOUBLE) END AS price,
         CASE WHEN typed THEN TRY_CAST(trim(raw[4], '"') AS DOUBLE) END AS bedrooms,
         CASE WHEN typed THEN TRY_CAST(trim(raw[5], '"') AS DOUBLE) END AS bathrooms,
         CASE WHEN typed THEN CASE WHEN raw[6] = '' THEN NULL WHEN starts_with(raw[6], '"') THEN replace(raw[6][2:length(raw[6]) - 1], '""', '"') ELSE raw[6] END END AS room_type,
         CASE WHEN typed THEN TRY_CAST(trim(raw[7], '"') AS DOUBLE) END AS square_feet,
         CASE WHEN typed THEN TRY_CAST(trim(raw[8], '"') AS DOUBLE) END AS host_is_superhost,
         CASE WHEN typed THEN CASE WHEN raw[9] = '' THEN NULL WHEN starts_with(raw[9], '"') THEN replace(raw[9][2:length(raw[9]) - 1], '""', '"') ELSE raw[9] END END AS state,
         CASE WHEN typed THEN CASE WHEN raw[10] = '' THEN NULL WHEN starts_with(raw[10], '"') THEN replace(raw[10][2:length(raw[10]) - 1], '""', '"') ELSE raw[10] END END AS cancellation_policy,
         CASE WHEN typed THEN TRY_CAST(trim(raw[11], '"') AS DOUBLE) END AS security_deposit,
         CASE WHEN typed THEN TRY_CAST(trim(raw[12], '"') AS DOUBLE) END AS cleaning_fee,
         CASE WHEN typed THEN TRY_CAST(trim(raw[13], '"') AS DOUBLE) END AS extra_people,
         CASE WHEN typed THEN TRY_CAST(trim(raw[14], '"') AS INTEGER) END AS number_of_reviews,
         CASE WHEN typed THEN TRY_CAST(trim(raw[15], '"') AS DOUBLE) END AS price_per_bedroom,
         CASE WHEN typed THEN TRY_CAST(trim(raw[16], '"') AS DOUBLE) END AS review_scores_rating,
         CASE WHEN typed THEN TRY_CAST(trim(raw[17], '"') AS DOUBLE) END AS instant_bookable
  FROM s
),
parsed AS (
  SELECT *, typed AND NOT (number_of_reviews IS NULL AND raw[14] NOT IN ('', '""')) AS good FROM v
)
SELECT file, line_no, id, name, price, bedrooms, bathrooms, room_type, square_feet, host_is_superhost, state, cancellation_policy, security_deposit, cleaning_fee, extra_people, number_of_reviews, price_per_bedroom, review_scores_rating, instant_bookable FROM parsed WHERE good
