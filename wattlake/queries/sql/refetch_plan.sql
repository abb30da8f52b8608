WITH expected AS (
    SELECT series_id, unnest(generate_series(coalesce(min(price_date), DATE '2021-10-29'), DATE '2024-10-28',
        INTERVAL 1 DAY))::DATE AS price_date
    FROM price_series LEFT JOIN price_history USING (series_id)
    GROUP BY series_id
), missing AS (
    SELECT *, price_date - (row_number() OVER (PARTITION BY series_id ORDER BY price_date))::INT AS gap
    FROM expected ANTI JOIN price_history USING (series_id, price_date)
), cut AS (
    SELECT *, (price_date - min(price_date) OVER (PARTITION BY series_id, gap)) // 91 AS part FROM missing
)
SELECT series_id, min(price_date) AS start_date, max(price_date) AS end_date, count(*)::INT AS day_count
FROM cut GROUP BY series_id, gap, part
