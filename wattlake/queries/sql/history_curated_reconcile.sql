WITH hours AS (
    SELECT series_id, price_date, max(abs(history.price - curated.price::DOUBLE)) AS gap,
           CASE WHEN count(curated.unit) = 0 THEN 'history' WHEN count(history.unit) = 0 THEN 'curated'
                WHEN min(abs(history.price - curated.price::DOUBLE)) < 0.000005 THEN 'agrees' ELSE 'differs' END AS kind
    FROM price_history history FULL JOIN hourly_prices curated USING (series_id, price_date, price_hour)
    GROUP BY series_id, price_date, price_hour
)
SELECT series_id, price_date, count(*) FILTER (kind = 'history') AS history_only,
       count(*) FILTER (kind = 'curated') AS curated_only,
       count(*) FILTER (kind = 'agrees') AS agreeing, count(*) FILTER (kind = 'differs') AS differing,
       max(gap) FILTER (kind = 'differs') AS max_gap
FROM hours GROUP BY series_id, price_date
