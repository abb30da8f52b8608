SELECT * FROM price_history
UNION ALL
SELECT series_id, price_date, price_hour, price, unit
FROM (${latest_range_rows})
SEMI JOIN (${backfill_windows}) USING (series_id, start_date, end_date)
ANTI JOIN price_history USING (series_id, price_date, price_hour)
