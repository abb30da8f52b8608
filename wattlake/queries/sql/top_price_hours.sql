SELECT series_id, side,
       (row_number() OVER (PARTITION BY series_id, side ORDER BY if(side = 'dearest', -price, price), price_date,
           price_hour))::INT AS place,
       price_date, price_hour, price
FROM (SELECT *, unnest(['dearest', 'cheapest']) AS side FROM price_history WHERE price IS NOT NULL)
QUALIFY place <= 10
