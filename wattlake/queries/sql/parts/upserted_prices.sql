-- The curated prices after upserting the table "incoming".
SELECT * FROM hourly_prices ANTI JOIN incoming USING (series_id, price_date, price_hour)
UNION ALL
SELECT incoming.* REPLACE (if(stored.series_id IS NULL, incoming.created_at, stored.created_at) AS created_at)
FROM incoming LEFT JOIN hourly_prices stored USING (series_id, price_date, price_hour)
