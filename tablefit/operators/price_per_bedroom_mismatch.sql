-- Rows whose exported price per bedroom disagrees with price / bedrooms.
SELECT id, price, bedrooms, price_per_bedroom, price / bedrooms AS expected
FROM listings
WHERE price IS NOT NULL AND NOT isnan(price) AND NOT isinf(price)
  AND bedrooms IS NOT NULL AND NOT isnan(bedrooms) AND NOT isinf(bedrooms) AND bedrooms > 0
  AND (price_per_bedroom IS NULL OR isnan(price_per_bedroom) OR abs(price_per_bedroom - price / bedrooms) > 0.005)
