WITH months AS (
    SELECT series_id, date_trunc('month', price_date)::DATE AS month_start, count(*) AS total_hours,
           avg(price) AS avg_price,
           max(price) AS max_price, min(price) AS min_price, stddev_samp(price) AS std_price,
           quantile_cont(price, 0.1) AS p10, quantile_cont(price, 0.5) AS p50, quantile_cont(price, 0.9) AS p90,
           count(*) FILTER (price > 150) / count(*) * 100 AS high_pct
    FROM price_history GROUP BY ALL
)
SELECT months.*,
       (months.avg_price - month_ago.avg_price) / nullif(month_ago.avg_price, 0) * 100 AS month_change_pct,
       (months.avg_price - year_ago.avg_price) / nullif(year_ago.avg_price, 0) * 100 AS year_change_pct
FROM months
LEFT JOIN months month_ago
    ON month_ago.series_id = months.series_id AND month_ago.month_start + INTERVAL 1 MONTH = months.month_start
LEFT JOIN months year_ago
    ON year_ago.series_id = months.series_id AND year_ago.month_start + INTERVAL 1 YEAR = months.month_start
