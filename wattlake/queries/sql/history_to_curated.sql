WITH fit AS (
    SELECT series_id, price_date, price_hour, try_cast(price::VARCHAR AS DECIMAL(10, 5)) AS price
    FROM price_history ANTI JOIN hourly_prices USING (series_id, price_date, price_hour)
    WHERE unit = 'EUR/MWh'
)
SELECT * FROM hourly_prices
UNION ALL
SELECT series_id, price_date, price_hour, ${exact_mean}, 'EUR/MWh', TIMESTAMP '2024-10-28 03:00:00'
FROM fit WHERE price IS NOT NULL GROUP BY series_id, price_date, price_hour
