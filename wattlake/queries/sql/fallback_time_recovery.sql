SELECT request_id, seq, stamp AS raw_datetime,
       if(regexp_full_match(stamp[1:10], '\d{4}-\d\d-\d\d'), try_cast(stamp[1:10] AS DATE), NULL) AS price_date,
       CASE WHEN length(stamp) <= 13 THEN 0
            WHEN regexp_full_match(stamp[12:13], '[01]\d|2[0-3]') THEN stamp[12:13]::INT END AS price_hour,
       price_date IS NOT NULL AND price_hour IS NOT NULL AS recovered
FROM (${range_elements})
WHERE json_type(element, 'datetime') = 'VARCHAR' AND NOT ${valid_datetime}
