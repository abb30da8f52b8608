WITH price_history AS (${default_period})
SELECT * FROM (${band_hourly_profile})
