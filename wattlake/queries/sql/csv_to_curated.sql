WITH firsts AS (
    SELECT lines.*, run_date
    FROM (${csv_to_staging}) lines JOIN processed_files USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY file_id, price_date, price_hour ORDER BY line_no) = 1
), incoming AS (
    SELECT series_id, try_cast(price_date AS DATE) AS price_date, price_hour,
           last(price ORDER BY run_date, file_id) AS price, last(unit ORDER BY run_date, file_id) AS unit,
           min(run_date) + INTERVAL 27 HOURS AS created_at
    FROM firsts
    WHERE try_cast(firsts.price_date AS DATE)::VARCHAR = firsts.price_date AND price_hour BETWEEN 0 AND 23
      AND firsts.price IS NOT NULL AND firsts.unit IS NOT NULL
    GROUP BY series_id, firsts.price_date, price_hour
)
${upserted_prices}
