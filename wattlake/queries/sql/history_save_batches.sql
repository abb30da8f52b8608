WITH offered AS (
    SELECT *, min(arrived_at) OVER (PARTITION BY batch_id) AS since FROM (SELECT DISTINCT * FROM price_batches)
), judged AS (
    SELECT batch_id,
           rank() OVER (PARTITION BY series_id, price_date, price_hour ORDER BY since, batch_id) = 1
               AND stored.price_date IS NULL AS is_new
    FROM offered
    LEFT JOIN (SELECT DISTINCT series_id, price_date, price_hour FROM price_history) stored
        USING (series_id, price_date, price_hour)
)
SELECT batch_id, count(*) AS rows_offered, count(*) FILTER (is_new) AS rows_inserted FROM judged GROUP BY batch_id
