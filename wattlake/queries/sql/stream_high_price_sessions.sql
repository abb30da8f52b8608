WITH hours AS (
    SELECT series_id, price_date + to_hours(price_hour) AS local_time, max(price) AS peak
    FROM price_batches WHERE price > 150 GROUP BY ALL
), marked AS (
    SELECT *, local_time - lag(local_time)
        OVER (PARTITION BY series_id ORDER BY local_time) > INTERVAL 3 HOURS AS opens FROM hours
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY series_id ORDER BY local_time) AS session_no FROM marked
)
SELECT series_id, min(local_time) AS start_time, max(local_time) AS end_time, count(*) AS high_hours,
       max(peak) AS peak_price
FROM numbered GROUP BY series_id, session_no
