WITH checked AS (
    SELECT seq, series_id, [
        if(regexp_full_match(price_date, '\d{4}-\d\d-\d\d') AND try_cast(price_date AS DATE) >= DATE '0001-01-01',
            NULL, 'bad_date'),
        if(price_hour BETWEEN 0 AND 23, NULL, 'bad_hour'),
        if(price IS NULL, 'null_price', NULL),
        if(abs(round(price, 5)) >= 100000, 'price_overflow', NULL),
        if(length(unit) <= 10, NULL, 'bad_unit'),
        if(price_date IS NOT NULL AND price_hour IS NOT NULL
           AND row_number() OVER (PARTITION BY series_id, price_date, price_hour ORDER BY seq) > 1, 'repeated_key',
           NULL)
    ] AS violations
    FROM price_staging
)
SELECT * FROM (SELECT seq, unnest(violations) AS violation, series_id FROM checked) WHERE violation IS NOT NULL
