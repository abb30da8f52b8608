WITH slots AS (
    SELECT series_id, unnest(range(7))::INT AS weekday_num FROM (SELECT DISTINCT series_id FROM price_history)
)
SELECT series_id, weekday_num,
       ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][weekday_num + 1] AS weekday_name,
       dayname(DATE '2024-01-01' + weekday_num) AS weekday_name_en,
       count(price_date) AS total_hours, avg(price) AS avg_price, stddev_samp(price) AS std_price
FROM slots LEFT JOIN (SELECT *, (isodow(price_date) - 1)::INT AS weekday_num FROM price_history)
    USING (series_id, weekday_num)
GROUP BY series_id, weekday_num
