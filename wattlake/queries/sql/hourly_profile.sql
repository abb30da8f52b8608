WITH hours AS (
    SELECT series_id, price_hour, avg(price) AS avg_price,
           max(avg_price) OVER (PARTITION BY series_id) AS highest,
           min(avg_price) OVER (PARTITION BY series_id) AS lowest
    FROM price_history GROUP BY series_id, price_hour
)
SELECT series_id, price_hour, avg_price,
       coalesce(price_hour = min(price_hour) FILTER (avg_price >= highest - 1e-9) OVER series, false) AS is_dearest,
       coalesce(price_hour = min(price_hour) FILTER (avg_price <= lowest + 1e-9) OVER series, false) AS is_cheapest
FROM hours WINDOW series AS (PARTITION BY series_id)
