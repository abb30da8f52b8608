WITH centred AS (
    SELECT series_id, day - avg(day) OVER cell AS x, price - avg(price) OVER cell AS y
    FROM (SELECT *, price_date - DATE '2024-01-01' AS day FROM price_history WHERE price IS NOT NULL)
    WINDOW cell AS (PARTITION BY series_id, isodow(price_date), price_hour)
), fitted AS (
    SELECT *, sum(x * y) OVER series / nullif(sum(x * x) OVER series, 0) AS slope
    FROM centred WINDOW series AS (PARTITION BY series_id)
)
SELECT series_id, count(*) AS price_count, any_value(slope) AS slope_per_day,
       if(sum(y * y) < 1e-9, NULL, 1 - sum(pow(y - slope * x, 2)) / sum(y * y)) AS explained_share
FROM fitted GROUP BY series_id
