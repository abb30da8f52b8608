WITH firsts AS (
    SELECT * FROM price_batches WHERE price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id, price_date, price_hour ORDER BY arrived_at, batch_id, seq) = 1
)
SELECT series_id, price_date + to_hours(6 * (price_hour // 6 - back)) AS window_start, count(*) AS hour_count,
       avg(price) AS avg_price, stddev_samp(price) AS std_price,
       if(abs(avg_price) > 1e-9, std_price / avg_price * 100, NULL) AS volatility_pct
FROM (SELECT *, unnest(range(4)) AS back FROM firsts)
GROUP BY series_id, window_start
