-- The rows of each series' latest date and of the 30 days before it.
SELECT * FROM main.price_history QUALIFY price_date >= max(price_date) OVER (PARTITION BY series_id) - 30
