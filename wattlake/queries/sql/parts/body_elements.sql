-- The array at indicator.values of the column "body"; null if the body is malformed.
CASE WHEN json_type(try_cast(body AS JSON), '/indicator/values') = 'ARRAY'
     THEN json_extract(try_cast(body AS JSON), '$$.indicator.values[*]') END
