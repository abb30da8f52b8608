SELECT series_id, run_date, (row_number() OVER (file ORDER BY request_id, seq))::INT AS line_no,
       price_date::VARCHAR AS price_date, price_hour, try_cast(amount AS DECIMAL(10, 5)) AS price, 'EUR/MWh' AS unit
FROM (${day_rows})
WHERE request_id IN (
    SELECT first(request_id ORDER BY fetched_at DESC, request_id DESC)
    FROM day_responses WHERE http_status = 200 GROUP BY indicator_code, run_date
)
WINDOW file AS (PARTITION BY series_id, run_date)
QUALIFY bool_and(amount IS NULL OR try_cast(amount AS DECIMAL(10, 5)) IS NOT NULL) OVER file
