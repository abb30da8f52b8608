-- One row per element of every range response with status 200.
SELECT *, element ->> 'datetime' AS stamp
FROM (
    SELECT * EXCLUDE (elements), unnest(elements) AS element, (generate_subscripts(elements, 1) - 1)::INT AS seq
    FROM (SELECT * EXCLUDE (body), ${body_elements} AS elements FROM range_responses WHERE http_status = 200)
)
