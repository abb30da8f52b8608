WITH attempts AS (
    SELECT 'range' AS feed, [series_id, start_date::VARCHAR, end_date::VARCHAR] AS request, * FROM range_responses
    UNION ALL BY NAME
    SELECT 'day' AS feed, [indicator_code, run_date::VARCHAR] AS request, * FROM day_responses
), requests AS (
    SELECT feed, count(*) AS tries, count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures,
           min(fetched_at) AS began, min(fetched_at) FILTER (http_status = 200) AS answered,
           answered IS NOT NULL AND first(http_status ORDER BY fetched_at, request_id) IS DISTINCT FROM 200 AS recovered
    FROM attempts GROUP BY feed, request
)
SELECT feed, began::DATE AS fetch_date, count(*) AS requests, sum(tries)::BIGINT AS attempts,
       sum(failures)::BIGINT AS failed_attempts, count(*) FILTER (recovered) AS recovered_requests,
       count(*) FILTER (answered IS NULL) AS lost_requests,
       max((epoch_us(answered) - epoch_us(began)) // 1000000) FILTER (recovered) AS max_recovery_seconds
FROM requests GROUP BY feed, fetch_date
