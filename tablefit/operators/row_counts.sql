-- Rows before and after the profiling range filter.
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE price >= 50 AND price <= 750 AND bathrooms > 0) AS filtered_rows
FROM listings
