WITH spans AS (
    SELECT series_id, (max(price_date) - min(price_date) + 1)::INT AS period_days FROM price_history GROUP BY series_id
)
SELECT series_id, price_hour, count(*) AS high_hours, period_days, high_hours / period_days * 100 AS risk_pct,
       row_number() OVER (PARTITION BY series_id ORDER BY high_hours DESC, price_hour) = 1 AS is_worst
FROM price_history JOIN spans USING (series_id)
WHERE price > 150
GROUP BY series_id, price_hour, period_days
