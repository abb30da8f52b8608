WITH prices AS (SELECT * FROM (${aged_history}) WHERE age <= 30 AND price IS NOT NULL)
SELECT series_id, 'daily' AS panel, price_date::VARCHAR AS item, avg(price) AS metric FROM prices GROUP BY ALL
UNION ALL
SELECT series_id, 'band', band, avg(price)
FROM prices JOIN hour_bands ON price_hour BETWEEN start_hour AND end_hour GROUP BY ALL
UNION ALL
SELECT series_id, 'weekday', (isodow(price_date) - 1)::VARCHAR, avg(price) FROM prices GROUP BY ALL
UNION ALL
SELECT series_id, 'hour', printf('%02d:00', price_hour), avg(price) FROM prices GROUP BY ALL
UNION ALL
SELECT series_id, 'risk', printf('%02d:00', price_hour), count(*) / 31 * 100 FROM prices WHERE price > 150 GROUP BY ALL
UNION ALL
SELECT series_id, 'percentile', unnest(['P10', 'P25', 'P50', 'P75', 'P90']),
       unnest(quantile_cont(price, [0.1, 0.25, 0.5, 0.75, 0.9]))
FROM prices GROUP BY series_id
