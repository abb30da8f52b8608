WITH periods AS (
    SELECT series_id, price_hour, price, coalesce(geo_code, 'unknown') AS geo_code,
           unnest([strftime(price_date, '%Y-%m'), strftime(price_date, '%Y'), 'all']) AS period_label
    FROM price_history LEFT JOIN price_series USING (series_id)
), bands AS (SELECT band, start_hour, end_hour FROM hour_bands UNION ALL SELECT 'all', 0, 23)
SELECT geo_code, period_label, band, count(*) AS total_hours, count(DISTINCT series_id) AS series_count,
       count(*) FILTER (price > 150) AS high_hours, avg(price) AS avg_price, max(price) AS max_price,
       min(price) AS min_price
FROM periods JOIN bands ON price_hour BETWEEN start_hour AND end_hour
GROUP BY ALL
