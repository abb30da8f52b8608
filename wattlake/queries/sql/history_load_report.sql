WITH loaded AS (${history_daily_update}), marked AS (
    SELECT *, false AS is_new FROM price_history
    UNION ALL
    SELECT *, true FROM (FROM loaded EXCEPT ALL FROM price_history)
), aged AS (
    SELECT *, max(price_date) OVER (PARTITION BY series_id) - price_date AS age FROM marked
), previous AS (
    SELECT series_id, count(*) AS previous_hours, avg(price) AS previous_avg
    FROM aged WHERE age BETWEEN 31 AND 60 GROUP BY series_id
)
SELECT series_id, max(price_date) AS end_date, count(*) AS total_hours, count(*) FILTER (is_new) AS new_hours,
       count(*) FILTER (price > 150) AS high_hours, avg(price) AS avg_price, max(price) AS max_price,
       min(price) AS min_price, stddev_samp(price) AS std_price,
       if(previous_hours IS NULL, 0, (avg(price) - previous_avg) / nullif(previous_avg, 0) * 100) AS avg_change_pct
FROM aged LEFT JOIN previous USING (series_id)
WHERE age <= 30
GROUP BY series_id, previous_hours, previous_avg
