-- The per-state summary ranked by size, then state, null last.
SELECT state, count(*) AS n, TRY_CAST(TRY_CAST(avg(price) AS VARCHAR) AS DECIMAL(12, 2)) AS avg_price, max(price) AS max_price,
       CAST(row_number() OVER (ORDER BY count(*) DESC, state ASC NULLS LAST) AS INTEGER) AS rank
FROM listings
GROUP BY state
