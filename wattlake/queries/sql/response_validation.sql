WITH parsed AS (
    SELECT *, ${body_elements} AS elements, flatten([json_keys(element) FOR element IN elements]) AS keys
    FROM range_responses
)
SELECT request_id, series_id,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN NOT coalesce(json_valid(body), false) THEN 'bad_json'
            WHEN json_type(try_cast(body AS JSON), '/indicator') IS DISTINCT FROM 'OBJECT' THEN 'no_indicator'
            WHEN coalesce(len(elements), 0) = 0 THEN 'no_values'
            WHEN NOT list_contains(keys, 'datetime') THEN 'no_datetime'
            WHEN NOT list_has_any(keys, ['value', 'price']) THEN 'no_price'
            ELSE 'ok' END AS verdict,
       if(verdict IN ('no_datetime', 'no_price', 'ok'), len(elements), 0)::INT AS element_count,
       CASE WHEN verdict = 'ok' THEN if(list_contains(keys, 'value'), 'value', 'price') END AS price_key
FROM parsed
