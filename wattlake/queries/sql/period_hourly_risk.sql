SELECT series_id, price_hour, count(*) AS high_hours, 31 AS period_days, high_hours / 31 * 100 AS risk_pct,
       row_number() OVER (PARTITION BY series_id ORDER BY high_hours DESC, price_hour) = 1 AS is_worst
FROM (${default_period})
WHERE price > 150
GROUP BY series_id, price_hour
