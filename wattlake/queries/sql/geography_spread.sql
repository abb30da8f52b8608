WITH located AS (
    SELECT *, min(value) OVER hour AS lowest, max(value) OVER hour AS highest
    FROM (${hourly_values}) JOIN price_series USING (series_id)
    WINDOW hour AS (PARTITION BY indicator_code, price_date, price_hour)
)
SELECT indicator_code, price_date, price_hour, count(*) AS geo_count,
       min(geo_code) FILTER (value <= lowest + 1e-9) AS cheapest_geo, min(value) AS min_price,
       min(geo_code) FILTER (value >= highest - 1e-9) AS dearest_geo, max(value) AS max_price,
       if(max_price - min_price < 1e-9, 0, max_price - min_price) AS spread
FROM located GROUP BY indicator_code, price_date, price_hour HAVING count(*) > 1
