WITH calendar AS (
    SELECT series_id, unnest(generate_series(min(price_date), max(price_date), INTERVAL 1 DAY))::DATE AS price_date
    FROM price_history GROUP BY series_id
), days AS (
    SELECT series_id, price_date, count(price_hour) AS stored_rows,
           CASE WHEN isodow(price_date) < 7 OR day(price_date) < 25 THEN 24
                WHEN month(price_date) = 3 THEN 23 WHEN month(price_date) = 10 THEN 25 ELSE 24 END AS clock_hours,
           coalesce(list(price_hour) FILTER (price IS NOT NULL), []) AS priced
    FROM calendar LEFT JOIN price_history USING (series_id, price_date)
    GROUP BY series_id, price_date
)
SELECT *, missing_hours = '' AS is_complete
FROM (
    SELECT * EXCLUDE (priced),
           coalesce(array_to_string([h FOR h IN range(24) IF NOT list_contains(priced, h)
               AND (h <> 2 OR clock_hours > 23)], ','), '') AS missing_hours
    FROM days
)
