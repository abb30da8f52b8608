SELECT series_id, price_date, band, count(*) AS hour_count, avg(price) AS avg_price, max(price) AS max_price,
       count(*) FILTER (price > 150) AS high_hours
FROM (${current_offers}) JOIN hour_bands ON price_hour BETWEEN start_hour AND end_hour
GROUP BY ALL
