SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY price_date) AS row_no,
       price_date, avg_price, max_price, min_price, peak_hour, valley_hour
FROM stored_daily_stats
