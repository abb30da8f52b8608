-- The stored statistics after upserting the table "fresh".
SELECT * FROM stored_daily_stats ANTI JOIN fresh USING (series_id, price_date)
UNION ALL
SELECT fresh.*, if(stored.series_id IS NULL, TIMESTAMP '2024-10-28 03:00:00', stored.created_at)
FROM fresh LEFT JOIN stored_daily_stats stored USING (series_id, price_date)
