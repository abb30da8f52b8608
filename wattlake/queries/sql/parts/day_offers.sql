-- The first element for each hour of every accepted day response, if its price fits the curated table.
SELECT * FROM (
    SELECT *, try_cast(amount AS DECIMAL(10, 5)) AS price, 'EUR/MWh' AS unit
    FROM (${day_rows})
    QUALIFY row_number() OVER (PARTITION BY request_id, series_id, price_date, price_hour ORDER BY seq) = 1
)
WHERE price IS NOT NULL
