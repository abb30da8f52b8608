WITH centred AS (
    SELECT *, median(price) OVER (PARTITION BY series_id, price_hour) AS median_price FROM price_history
), scaled AS (
    SELECT *, median(abs(price - median_price)) OVER (PARTITION BY series_id, price_hour) AS deviation FROM centred
)
SELECT series_id, price_date, price_hour, price, median_price, (price - median_price) / (1.4826 * deviation) AS score
FROM scaled WHERE deviation >= 1e-9 AND abs(score) > 3.5
