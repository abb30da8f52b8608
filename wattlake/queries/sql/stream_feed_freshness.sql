SELECT series_id, arrived_at::DATE AS arrival_date, sum(copies)::BIGINT AS delivered_rows, count(*) AS distinct_rows,
       count(DISTINCT batch_id) AS batch_count, count(*) FILTER (price IS NULL) AS null_prices,
       count(*) FILTER (price_date < arrived_at::DATE - 1) AS late_rows,
       max(price_date + to_hours(price_hour)) AS newest_time
FROM (SELECT *, count(*) AS copies FROM price_batches GROUP BY ALL)
GROUP BY ALL
