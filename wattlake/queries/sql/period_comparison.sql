WITH prices AS (
    SELECT *, price_date >= DATE '2024-09-16' AS recent FROM price_history
    WHERE price_date BETWEEN DATE '2024-08-06' AND DATE '2024-10-27'
)
SELECT series_id, count(*) FILTER (recent) AS total_hours, count(*) FILTER (NOT recent) AS previous_hours,
       avg(price) FILTER (recent) AS avg_price, max(price) FILTER (recent) AS max_price,
       min(price) FILTER (recent) AS min_price,
       avg(price) FILTER (NOT recent) AS previous_avg, max(price) FILTER (NOT recent) AS previous_max,
       min(price) FILTER (NOT recent) AS previous_min,
       if(previous_hours = 0, 0, (avg_price - previous_avg) / nullif(previous_avg, 0) * 100) AS avg_change_pct,
       if(previous_hours = 0, 0, (max_price - previous_max) / nullif(previous_max, 0) * 100) AS max_change_pct,
       if(previous_hours = 0, 0, (min_price - previous_min) / nullif(previous_min, 0) * 100) AS min_change_pct
FROM prices GROUP BY series_id HAVING total_hours > 0
