SELECT series_id, band, price_hour, avg(price) AS avg_price
FROM price_history JOIN hour_bands ON price_hour BETWEEN start_hour AND end_hour
GROUP BY ALL
