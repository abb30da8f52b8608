-- The history with each row's age in days before its series' latest date.
SELECT *, max(price_date) OVER (PARTITION BY series_id) AS end_date, end_date - price_date AS age FROM price_history
