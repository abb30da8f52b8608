SELECT series_id, bool_or(geo_code IS NOT NULL) AS listed, count(price_date) AS stored_rows,
       min(price_date) AS first_date, max(price_date) AS last_date,
       min(price_date + to_hours(price_hour)) AS first_time, max(price_date + to_hours(price_hour)) AS last_time,
       strftime(last_date, '%d/%m/%Y') AS last_update, (DATE '2024-10-28' - last_date)::INT AS days_behind,
       stored_rows < 100 AS needs_backfill
FROM price_series FULL JOIN price_history USING (series_id)
GROUP BY series_id
