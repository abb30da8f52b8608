-- The offers of the latest successful response to each day request.
SELECT * FROM (${day_offers})
WHERE request_id IN (
    SELECT first(request_id ORDER BY fetched_at DESC, request_id DESC)
    FROM day_responses WHERE http_status = 200 GROUP BY indicator_code, run_date
)
