SELECT series_id, price_date, price_hour, price, price - 150 AS excess FROM price_history WHERE price > 150
