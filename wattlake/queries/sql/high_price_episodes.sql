WITH hours AS (
    SELECT series_id, price_date + to_hours(price_hour) AS local_time, max(price) AS peak,
           local_time - to_hours(row_number() OVER (PARTITION BY series_id ORDER BY price_date, price_hour)) AS episode
    FROM price_history WHERE price > 150 GROUP BY series_id, price_date, price_hour
)
SELECT series_id, min(local_time) AS start_time, max(local_time) AS end_time, count(*) AS hour_count,
       max(peak) AS peak_price
FROM hours GROUP BY series_id, episode
