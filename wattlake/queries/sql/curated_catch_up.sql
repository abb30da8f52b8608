WITH incoming AS (
    SELECT series_id, price_date, price_hour, arg_max(price, run_date) AS price, 'EUR/MWh' AS unit,
           min(run_date) + INTERVAL 27 HOURS AS created_at
    FROM (${latest_day_offers})
    GROUP BY series_id, price_date, price_hour
)
${upserted_prices}
