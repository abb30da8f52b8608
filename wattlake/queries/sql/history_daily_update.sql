SELECT * FROM price_history
UNION ALL
SELECT series_id, price_date, price_hour, price, unit
FROM (${latest_range_rows})
SEMI JOIN price_series USING (series_id)
ANTI JOIN price_history USING (series_id, price_date, price_hour)
WHERE start_date = DATE '2024-10-27' AND end_date = DATE '2024-10-28'
