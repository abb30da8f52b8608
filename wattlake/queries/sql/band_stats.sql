WITH slots AS (
    SELECT series_id, unnest((SELECT list(hour_bands) FROM hour_bands), recursive := true)
    FROM (SELECT DISTINCT series_id FROM price_history)
)
SELECT slots.series_id, band, count(price_hour) AS total_hours, avg(price) AS avg_price, max(price) AS max_price,
       min(price) AS min_price, stddev_samp(price) AS std_price, count(*) FILTER (price > 150) AS high_hours,
       high_hours / nullif(total_hours, 0) * 100 AS high_pct
FROM slots LEFT JOIN price_history prices
    ON prices.series_id = slots.series_id AND price_hour BETWEEN start_hour AND end_hour
GROUP BY slots.series_id, band
