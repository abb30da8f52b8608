WITH modes AS (
    SELECT series_id, count(price_date) AS rows_before, if(rows_before < 100, 'initial', 'daily') AS load_mode
    FROM price_series LEFT JOIN price_history USING (series_id)
    GROUP BY series_id
), windows AS (
    SELECT series_id, start_date, end_date
    FROM (${backfill_windows}) JOIN modes USING (series_id) WHERE load_mode = 'initial'
    UNION ALL
    SELECT series_id, DATE '2024-10-27', DATE '2024-10-28' FROM modes WHERE load_mode = 'daily'
), fetched AS (
    SELECT series_id, seq, stored.price_date IS NULL AS is_new
    FROM (${latest_range_rows})
    SEMI JOIN windows USING (series_id, start_date, end_date)
    LEFT JOIN (SELECT DISTINCT series_id, price_date, price_hour FROM price_history) stored
        USING (series_id, price_date, price_hour)
)
SELECT series_id, load_mode, rows_before,
       count(seq) AS rows_fetched,
       count(*) FILTER (is_new) AS rows_inserted,
       rows_before + rows_inserted AS rows_after,
       rows_fetched > 0 AS succeeded
FROM modes LEFT JOIN fetched USING (series_id)
GROUP BY series_id, load_mode, rows_before
