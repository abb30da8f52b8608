SELECT series_id, unnest(['P10', 'P25', 'P50', 'P75', 'P90']) AS label,
       unnest(quantile_cont(price, [0.1, 0.25, 0.5, 0.75, 0.9])) AS price
FROM price_history WHERE price IS NOT NULL GROUP BY series_id
