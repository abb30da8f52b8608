SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY price_date, price_hour) AS row_no,
       price_date, price_hour, price, unit
FROM hourly_prices
