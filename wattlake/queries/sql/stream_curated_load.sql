WITH incoming AS (
    SELECT series_id, price_date, price_hour, last(price ORDER BY fetched_at, request_id) AS price,
           'EUR/MWh' AS unit, min(fetched_at) AS created_at
    FROM (${day_offers})
    GROUP BY series_id, price_date, price_hour
), fresh AS (
    SELECT series_id, price_date, ${daily_measures}
    FROM (${upserted_prices}) SEMI JOIN incoming USING (series_id, price_date)
    GROUP BY series_id, price_date
)
SELECT * EXCLUDE (created_at) FROM (${refreshed_stats})
