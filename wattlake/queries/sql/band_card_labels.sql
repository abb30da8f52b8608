SELECT series_id, band, band_order, band || ' (' || start_hour || '-' || end_hour || 'h)' AS title,
       round(avg_price::DECIMAL(38, 9), 2) || ' €/MWh' AS avg_label,
       round(high_pct::DECIMAL(38, 9), 1) || '%' AS risk_label
FROM (${period_band_stats}) JOIN hour_bands USING (band)
