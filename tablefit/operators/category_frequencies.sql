-- Rows per value of each categorical column and of state.
SELECT 'room_type' AS "column", room_type AS value, count(*) AS n FROM listings GROUP BY 2
UNION ALL
SELECT 'host_is_superhost' AS "column", CAST(host_is_superhost AS VARCHAR) AS value, count(*) AS n FROM listings GROUP BY 2
UNION ALL
SELECT 'cancellation_policy' AS "column", cancellation_policy AS value, count(*) AS n FROM listings GROUP BY 2
UNION ALL
SELECT 'instant_bookable' AS "column", CAST(instant_bookable AS VARCHAR) AS value, count(*) AS n FROM listings GROUP BY 2
UNION ALL
SELECT 'state' AS "column", state AS value, count(*) AS n FROM listings GROUP BY 2
