SELECT series_id, price, count(*) AS hours_at,
       (sum(hours_at) OVER (PARTITION BY series_id ORDER BY price DESC))::BIGINT AS hours_at_or_above,
       hours_at_or_above / sum(hours_at) OVER (PARTITION BY series_id) * 100 AS duration_pct
FROM price_history WHERE price IS NOT NULL GROUP BY series_id, price
