WITH offers AS (
    SELECT * FROM price_batches WHERE price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id, price_date, price_hour, batch_id ORDER BY seq) = 1
), changes AS (
    SELECT * FROM offers
    QUALIFY price IS DISTINCT FROM lag(price)
        OVER (PARTITION BY series_id, price_date, price_hour ORDER BY arrived_at, batch_id)
)
SELECT series_id, price_date, price_hour, (row_number() OVER arrival)::INT AS version_no, price, batch_id,
       arrived_at AS valid_from, lead(arrived_at) OVER arrival AS valid_to
FROM changes WINDOW arrival AS (PARTITION BY series_id, price_date, price_hour ORDER BY arrived_at, batch_id)
