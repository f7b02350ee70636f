-- One row per request, from its earliest delivery.
SELECT * FROM price_requests
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1
