WITH named AS (
    SELECT 'range/' || series_id || '/' || start_date || '_' || end_date AS archive_name, * FROM range_responses
    UNION ALL BY NAME
    SELECT 'day/' || indicator_code || '/' || run_date AS archive_name, * FROM day_responses
)
SELECT archive_name, request_id, strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM named
WHERE http_status = 200 AND body IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY archive_name ORDER BY fetched_at DESC, request_id DESC) = 1
