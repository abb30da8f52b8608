WITH flagged AS (
    SELECT *,
           bool_or(json_exists(element, 'value')) OVER body AS has_value,
           bool_or(json_exists(element, 'price')) OVER body AS has_price,
           bool_or(json_exists(element, 'geo_id')) OVER body AS has_geo,
           CASE WHEN has_value THEN element -> 'value' ELSE element -> 'price' END AS amount
    FROM (${range_elements})
    WINDOW body AS (PARTITION BY request_id)
)
SELECT request_id, seq, series_id,
       try_cast(stamp[1:10] AS DATE) AS price_date,
       try_cast(stamp[12:13] AS INT) AS price_hour,
       CASE WHEN json_type(amount) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN amount::DOUBLE END AS price,
       'EUR/MWh' AS unit
FROM flagged
WHERE (has_value OR has_price) AND (NOT has_geo OR (element ->> 'geo_id') = geo_code) AND ${valid_datetime}
