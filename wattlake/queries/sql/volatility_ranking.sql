WITH months AS (
    SELECT date_trunc('month', price_date)::DATE AS month_start, series_id,
           stddev_samp(price) / avg(price) * 100 AS volatility_pct
    FROM price_history GROUP BY ALL HAVING count(price) > 1 AND avg(price) > 1e-9
)
SELECT *, rank() OVER (PARTITION BY month_start ORDER BY round(volatility_pct, 6) DESC) AS volatility_rank,
       count(*) OVER (PARTITION BY month_start) AS series_ranked
FROM months
