-- One row per element of every accepted day response, with the price as text.
WITH elements AS (
    SELECT * EXCLUDE (elements), unnest(elements) AS element, (generate_subscripts(elements, 1) - 1)::INT AS seq
    FROM (SELECT * EXCLUDE (body), ${body_elements} AS elements FROM day_responses WHERE http_status = 200)
)
SELECT request_id, seq, run_date, fetched_at, stamp,
       indicator_code || ':' || coalesce(element ->> 'geo_id', '8741') AS series_id,
       try_cast(stamp[1:10] AS DATE) AS price_date,
       try_cast(stamp[12:13] AS INT) AS price_hour,
       CASE WHEN json_type(element, 'value') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN element ->> 'value' END AS amount
FROM (SELECT *, element ->> 'datetime' AS stamp FROM elements)
WINDOW body AS (PARTITION BY request_id)
QUALIFY bool_or(json_exists(element, 'value')) OVER body AND bool_and(${valid_datetime}) OVER body
