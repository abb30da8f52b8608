WITH tried AS (
    SELECT series_id, window_no, start_date, end_date, count(request_id) AS attempts,
           last(request_id ORDER BY fetched_at, request_id) FILTER (http_status = 200) AS request_id
    FROM (${backfill_windows}) LEFT JOIN range_responses USING (series_id, start_date, end_date)
    GROUP BY series_id, window_no, start_date, end_date
)
SELECT tried.*, coalesce(len(${body_elements}), 0)::INT AS element_count,
       CASE WHEN attempts = 0 THEN 'missing' WHEN request_id IS NULL THEN 'failed'
            WHEN element_count = 0 THEN 'empty' ELSE 'ok' END AS outcome
FROM tried LEFT JOIN range_responses USING (request_id)
