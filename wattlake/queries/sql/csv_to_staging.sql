WITH files AS (
    SELECT file_id, series_id, [line FOR line IN regexp_split_to_array(csv_text, '\r?\n') IF line <> ''] AS lines
    FROM processed_files
), records AS (
    SELECT file_id, series_id, lines[1] AS header, string_split(unnest(lines[2:]), ',') AS field,
           generate_subscripts(lines[2:], 1)::INT AS line_no
    FROM files
    WHERE lines[1] IN ('fecha,hora,precio_kwh,unidad', 'fecha,hora,precio_kwh,unidad,fecha_str')
)
SELECT file_id, line_no, series_id,
       nullif(field[1], '') AS price_date,
       if(regexp_full_match(field[2], '[+-]?\d+'), try_cast(field[2] AS INT), NULL) AS price_hour,
       if(regexp_full_match(field[3], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(field[3] AS DECIMAL(10, 5)),
           NULL) AS price,
       nullif(field[4], '') AS unit
FROM records
QUALIFY bool_and(
    len(field) = len(string_split(header, ',')) AND price_hour IS NOT NULL AND (field[3] = '' OR price IS NOT NULL)
    AND length(field[1]) <= 10 AND length(field[4]) <= 10
) OVER (PARTITION BY file_id)
