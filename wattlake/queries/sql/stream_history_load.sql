SELECT * FROM price_history
UNION ALL
SELECT series_id, price_date, price_hour, price, unit
FROM (${range_extract})
JOIN (SELECT request_id, fetched_at FROM range_responses) USING (request_id)
ANTI JOIN price_history USING (series_id, price_date, price_hour)
QUALIFY rank() OVER (PARTITION BY series_id, price_date, price_hour ORDER BY fetched_at, request_id) = 1
