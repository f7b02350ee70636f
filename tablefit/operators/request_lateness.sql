-- Per day sent: deliveries, requests, redeliveries, late deliveries, longest delay.
SELECT CAST(timezone('UTC', sent_at) AS DATE) AS day, count(*) AS deliveries, count(DISTINCT request_id) AS requests,
       count(*) - count(DISTINCT request_id) AS redeliveries,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(sent_at)) / 3600000000.0 > 1.0) AS late_deliveries,
       max((epoch_us(received_at) - epoch_us(sent_at)) / 3600000000.0) AS max_delay_hours
FROM price_requests
GROUP BY 1
