WITH reach AS (
    SELECT series_id, price, price_date + age::INT AS end_date, age <= 30 AS recent
    FROM (SELECT *, unnest(range(61)) AS age FROM price_history)
), periods AS (
    SELECT series_id, end_date, count(*) FILTER (recent) AS total_hours, avg(price) FILTER (recent) AS avg_price,
           max(price) FILTER (recent) AS max_price, min(price) FILTER (recent) AS min_price,
           stddev_samp(price) FILTER (recent) AS std_price,
           count(*) FILTER (recent AND price > 150) / total_hours * 100 AS high_pct,
           if(bool_and(recent), 0, (avg_price / nullif(avg(price) FILTER (NOT recent), 0) - 1) * 100) AS avg_change_pct
    FROM reach SEMI JOIN (SELECT DISTINCT series_id, price_date AS end_date FROM price_history)
        USING (series_id, end_date)
    GROUP BY series_id, end_date
)
SELECT *, CASE WHEN round(avg_change_pct, 9) > 5 THEN 'rising'
    WHEN round(avg_change_pct, 9) < -5 THEN 'falling' ELSE 'none' END AS trend
FROM periods
