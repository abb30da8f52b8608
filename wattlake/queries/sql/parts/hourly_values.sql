-- The mean of each hour's non-null history prices.
SELECT series_id, price_date, price_hour, price_date + to_hours(price_hour) AS local_time, avg(price) AS value
FROM price_history WHERE price IS NOT NULL GROUP BY ALL
