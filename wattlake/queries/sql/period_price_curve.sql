SELECT series_id, price_date + to_hours(price_hour) AS local_time, price,
       avg(price) OVER (PARTITION BY series_id, price_date) AS day_avg_price
FROM (${aged_history}) WHERE age <= 30
