WITH incoming AS (
    SELECT series_id, price_date, price_hour, price FROM (${latest_day_offers}) WHERE run_date = DATE '2024-10-27'
), merged AS (
    SELECT * FROM incoming
    UNION ALL BY NAME
    SELECT * FROM hourly_prices ANTI JOIN incoming USING (series_id, price_date, price_hour)
), fresh AS (
    SELECT series_id, price_date, ${daily_measures}
    FROM merged WHERE price_date = DATE '2024-10-27' GROUP BY series_id, price_date
)
${refreshed_stats}
