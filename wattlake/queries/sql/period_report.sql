WITH aged AS (${aged_history}), prices AS (SELECT *, series_id AS grp FROM aged WHERE age <= 30), recent AS (
    SELECT series_id, end_date - 30 AS start_date, end_date, count(*) AS total_hours, avg(price) AS avg_price,
           max(price) AS max_price, min(price) AS min_price, stddev_samp(price) AS std_price,
           count(*) FILTER (price > 150) AS high_hours, high_hours / total_hours * 100 AS high_pct,
           std_price / nullif(avg_price, 0) * 100 AS volatility_pct
    FROM prices GROUP BY series_id, end_date
), previous AS (
    SELECT series_id, avg(price) AS mean, max(price) AS highest, min(price) AS lowest
    FROM aged WHERE age BETWEEN 31 AND 60 GROUP BY series_id
)
SELECT recent.*, previous.series_id IS NOT NULL AS has_previous,
       if(has_previous, (avg_price - mean) / nullif(mean, 0) * 100, 0) AS avg_change_pct,
       if(has_previous, (max_price - highest) / nullif(highest, 0) * 100, 0) AS max_change_pct,
       if(has_previous, (min_price - lowest) / nullif(lowest, 0) * 100, 0) AS min_change_pct,
       dearest_band, cheapest_band, spread_pct AS band_spread_pct
FROM recent LEFT JOIN previous USING (series_id) LEFT JOIN (${extreme_bands}) ON grp = recent.series_id
