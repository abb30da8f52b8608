SELECT series_id, threshold, count(*) FILTER (price > threshold) AS high_hours, high_hours / count(*) * 100 AS high_pct,
       count(DISTINCT price_date) FILTER (price > threshold) AS high_days,
       avg(price) FILTER (price > threshold) AS avg_high_price
FROM (SELECT *, unnest(generate_series(50, 300, 10))::INT AS threshold FROM price_history)
GROUP BY series_id, threshold
