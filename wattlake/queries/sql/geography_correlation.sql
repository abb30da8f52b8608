WITH located AS (SELECT * FROM (${hourly_values}) JOIN price_series USING (series_id))
SELECT a.series_id AS series_a, b.series_id AS series_b, count(*) AS shared_hours,
       if(least(max(a.value) - min(a.value), max(b.value) - min(b.value)) < 1e-9, NULL,
           corr(a.value, b.value)) AS correlation,
       avg(abs(a.value - b.value)) AS mean_abs_gap
FROM located a JOIN located b USING (indicator_code, price_date, price_hour)
WHERE a.series_id < b.series_id
GROUP BY ALL HAVING count(*) > 1
