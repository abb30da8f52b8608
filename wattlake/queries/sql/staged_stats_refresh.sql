WITH incoming AS (${clean_staged_rows}), fresh AS (
    SELECT series_id, price_date, ${daily_measures}
    FROM (${upserted_prices}) SEMI JOIN incoming USING (series_id, price_date)
    GROUP BY series_id, price_date
)
${refreshed_stats}
