-- The staged rows that break no constraint, as curated prices.
SELECT series_id, try_cast(price_date AS DATE) AS price_date, price_hour,
       try_cast(round(price, 5) AS DECIMAL(10, 5)) AS price,
       unit, TIMESTAMP '2024-10-28 03:00:00' AS created_at
FROM price_staging ANTI JOIN (${staging_violations}) USING (seq)
