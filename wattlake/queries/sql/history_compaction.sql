SELECT * FROM price_history
QUALIFY row_number() OVER (PARTITION BY series_id, price_date, price_hour, price, unit)
    <= if(price_hour = 2 AND month(price_date) = 10 AND day(price_date) > 24 AND dayofweek(price_date) = 0, 2, 1)
