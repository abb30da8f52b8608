SELECT series_id, price_date, price_hour, count(*) AS stored_rows,
       count(DISTINCT price) + bool_or(price IS NULL)::INT AS distinct_prices, min(price) AS min_price,
       max(price) AS max_price,
       CASE WHEN stored_rows = 2 AND price_hour = 2 AND month(price_date) = 10 AND day(price_date) > 24
           AND isodow(price_date) = 7
            THEN 'clock_change' WHEN distinct_prices = 1 THEN 'copies' ELSE 'conflict' END AS kind
FROM price_history GROUP BY series_id, price_date, price_hour HAVING count(*) > 1
