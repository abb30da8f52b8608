-- The dearest and cheapest band for each value of "grp" in the table "prices".
SELECT grp,
       arg_min(band, band_order) FILTER (mean >= highest - 1e-9) AS dearest_band, max(mean) AS dearest_avg,
       arg_min(band, band_order) FILTER (mean <= lowest + 1e-9) AS cheapest_band, min(mean) AS cheapest_avg,
       (dearest_avg - cheapest_avg) / nullif(cheapest_avg, 0) * 100 AS spread_pct
FROM (
    SELECT grp, band, band_order, avg(price) AS mean,
           max(mean) OVER (PARTITION BY grp) AS highest, min(mean) OVER (PARTITION BY grp) AS lowest
    FROM prices JOIN hour_bands ON price_hour BETWEEN start_hour AND end_hour
    WHERE price IS NOT NULL
    GROUP BY grp, band, band_order
)
GROUP BY grp
