-- uses: parsed_export
WITH header AS (
    SELECT string_split(regexp_extract(arg_min(file_text, file_name), '[^\x{FEFF}\r\n]+'), ',')
        AS names
    FROM export_header
),
layout AS (
    SELECT CAST(generate_subscripts(names, 1) AS INTEGER) AS column_no, unnest(names) AS header_name
    FROM header
),
cells AS (
    SELECT generate_subscripts(fields, 1) AS place, unnest(fields) AS value
    FROM parsed_export
    WHERE outcome = 'loaded'
)
SELECT column_no, header_name,
       CASE
           WHEN count(value) = 0 THEN 'empty'
           WHEN bool_and(regexp_full_match(value, '-?[0-9]+')) THEN 'integer'
           WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) THEN 'decimal'
           ELSE 'text'
       END AS inferred_type,
       count(value) AS non_null_rows
FROM layout
LEFT JOIN cells ON place = column_no
GROUP BY ALL
