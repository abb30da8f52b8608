-- Every column but the message.
WITH report AS (${period_report}), fired AS (
    SELECT series_id, 1 AS rule, if(avg_change_pct > 0, 'rising', 'falling') AS code, abs(avg_change_pct) AS metric
    FROM report WHERE round(abs(avg_change_pct), 9) > 5
    UNION ALL SELECT series_id, 2, 'volatile', volatility_pct FROM report WHERE round(volatility_pct, 9) > 30
    UNION ALL SELECT series_id, 3, 'high_prices', high_pct FROM report WHERE round(high_pct, 9) > 20
    UNION ALL SELECT series_id, 4, 'band_spread', band_spread_pct FROM report WHERE round(band_spread_pct, 9) > 30
)
SELECT series_id, (row_number() OVER (PARTITION BY series_id ORDER BY rule))::INT AS ordinal,
       coalesce(code, 'stable') AS code, metric
FROM report LEFT JOIN fired USING (series_id)
