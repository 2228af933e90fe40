WITH layout AS (
    SELECT column_name, CAST(row_number() OVER () AS INTEGER) AS column_no, column_type
    FROM (DESCRIBE safety_events)
),
filled AS (
    SELECT * FROM (SELECT count(COLUMNS(*)) FROM safety_events)
    UNPIVOT (non_null_rows FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, column_no,
       CASE column_type
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'INTEGER' THEN 'int'
           WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
           ELSE lower(column_type)
       END AS data_type,
       non_null_rows,
       (SELECT count(*) FROM safety_events) - non_null_rows AS null_rows
FROM layout
JOIN filled USING (column_name)
