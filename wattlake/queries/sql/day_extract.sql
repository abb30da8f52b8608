SELECT request_id, seq, series_id, price_date, price_hour,
       regexp_replace(stamp, '(Z|[+-]\d\d:\d\d)\z', '')::TIMESTAMP - to_minutes(
           CASE WHEN stamp[-1] = 'Z' THEN 0
                WHEN stamp[-6] IN ('+', '-')
                    THEN (stamp[-6] || '1')::INT * (stamp[-5:-4]::INT * 60 + stamp[-2:]::INT) END
       ) AS utc_time,
       amount::DOUBLE AS price,
       'EUR/MWh' AS unit
FROM (${day_rows})
