SELECT series_id, price_date, price_hour, price, coalesce(alert_threshold, 150) AS threshold, batch_id, arrived_at
FROM price_batches LEFT JOIN price_series USING (series_id)
WHERE price > threshold
QUALIFY row_number() OVER (PARTITION BY series_id, price_date, price_hour ORDER BY arrived_at, batch_id, seq) = 1
