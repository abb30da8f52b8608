WITH worst AS (
    SELECT series_id, price_hour FROM (${aged_history}) WHERE age <= 30 AND price > 150 GROUP BY series_id, price_hour
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY count(*) DESC, price_hour) = 1
)
SELECT series_id,
       strftime(start_date, '%d/%m/%Y') || ' - ' || strftime(end_date, '%d/%m/%Y') AS period_label,
       round(avg_price::DECIMAL(38, 9), 2) || ' €/MWh' AS avg_label,
       round(max_price::DECIMAL(38, 9), 2) || ' €/MWh' AS max_label,
       round(std_price::DECIMAL(38, 9), 2) || ' €/MWh' AS std_label,
       if(has_previous, round(avg_change_pct::DECIMAL(38, 9), 1) || '%', NULL) AS avg_delta_label,
       if(has_previous, round(max_change_pct::DECIMAL(38, 9), 1) || '%', NULL) AS max_delta_label,
       high_hours || ' h (' || round(high_pct::DECIMAL(38, 9), 1) || '%)' AS high_label,
       printf('%02d:00', price_hour) AS worst_hour_label
FROM (${period_report}) LEFT JOIN worst USING (series_id)
