WITH windows AS (
    SELECT series_id, price_date, price_hour AS start_hour, sum(price) OVER ahead AS total,
           count(*) OVER ahead AS hours,
           avg(price) OVER (PARTITION BY series_id, price_date) AS day_avg
    FROM hourly_prices
    WINDOW ahead AS (PARTITION BY series_id, price_date ORDER BY price_hour RANGE BETWEEN CURRENT ROW AND 3 FOLLOWING)
)
SELECT series_id, price_date, start_hour, total / 4 AS window_avg, day_avg, round(day_avg - window_avg, 9) AS saving
FROM windows WHERE hours = 4
QUALIFY row_number() OVER (PARTITION BY series_id, price_date ORDER BY total, start_hour) = 1
