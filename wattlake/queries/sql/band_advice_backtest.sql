WITH prices AS (
    SELECT *, date_trunc('month', price_date)::DATE AS month_start, {'series': series_id, 'month': month_start} AS grp
    FROM price_history
), best AS (${extreme_bands})
SELECT series_id, month_start, earlier.cheapest_band AS advised_band,
       avg(price) FILTER (price_hour BETWEEN start_hour AND end_hour) AS advised_avg,
       best.cheapest_band AS best_band, best.cheapest_avg AS best_avg, avg(price) AS month_avg,
       earlier.cheapest_band = best.cheapest_band AS advice_held
FROM prices
JOIN best USING (grp)
JOIN best earlier ON earlier.grp.series = series_id AND earlier.grp.month + INTERVAL 1 MONTH = month_start
JOIN hour_bands ON band = earlier.cheapest_band
GROUP BY ALL
