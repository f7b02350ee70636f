-- Per state: rows, mean price as decimal(12,2), highest price; unfiltered.
SELECT state, count(*) AS n, TRY_CAST(TRY_CAST(avg(price) AS VARCHAR) AS DECIMAL(12, 2)) AS avg_price, max(price) AS max_price
FROM listings
GROUP BY state
