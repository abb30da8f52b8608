SELECT series_id, price_date, count(*) AS total_hours, avg(price) AS avg_price FROM price_history GROUP BY ALL
