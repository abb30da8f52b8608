-- The hourly rows of the latest successful response to each range request.
SELECT extracted.*, start_date, end_date
FROM (${range_extract}) extracted
JOIN (
    SELECT request_id, start_date, end_date FROM range_responses WHERE http_status = 200
    QUALIFY row_number()
        OVER (PARTITION BY series_id, start_date, end_date ORDER BY fetched_at DESC, request_id DESC) = 1
) USING (request_id)
