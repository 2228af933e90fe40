-- Each archived export record with its outcome and its fields, next to the header's names.
WITH header AS (
    SELECT regexp_extract(arg_min(file_text, file_name), '[^\x{FEFF}\r\n]+') AS line
    FROM export_header
),
tokens AS (
    SELECT *, (SELECT string_split(line, ',') FROM header) AS names,
           regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw,
           regexp_full_match(record_text || ',', '(("([^"]|"")*")?([^,"][^,]*)?,)*') AS closed
    FROM export_records
)
SELECT file_name, names,
       CASE
           WHEN record_text = '' THEN 'skipped'
           WHEN NOT closed OR len(raw) > len(names) THEN 'quarantined'
           ELSE 'loaded'
       END AS outcome,
       [
           if(text IN ('', 'NULL', 'null', 'NA', 'N/A', 'NaN', 'nan'), NULL, text)
           FOR text IN [if(f[1] = '"', replace(f[2:-2], '""', '"'), f) FOR f IN raw]
       ] AS fields
FROM tokens
