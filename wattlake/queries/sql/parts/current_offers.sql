-- For each hour, the first priced row of the last batch that has one.
SELECT * FROM price_batches WHERE price IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY series_id, price_date, price_hour ORDER BY arrived_at DESC, batch_id DESC, seq) = 1
