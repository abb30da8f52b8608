-- The thirteen backfill windows of every listed series.
SELECT series_id, (n + 1)::INT AS window_no,
       DATE '2021-10-29' + 91 * n::INT AS start_date,
       least(start_date + 90, DATE '2024-10-28') AS end_date
FROM (SELECT series_id, unnest(range(13)) AS n FROM price_series)
