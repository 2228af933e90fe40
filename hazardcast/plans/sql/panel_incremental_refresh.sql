-- The panel of all current reports, compared with that of the reports known before the first load.
-- uses: dated_events
WITH loads AS (
    SELECT 'first' AS stage, * FROM dated_events WHERE received_at < TIMESTAMP '2018-04-18'
    UNION ALL
    SELECT 'final', * FROM dated_events
),
latest AS (
    SELECT * FROM loads
    QUALIFY row_number() OVER (PARTITION BY stage, event_id ORDER BY revision DESC) = 1
),
panels AS (
    SELECT stage, business_unit AS unit, local_day AS day,
           count(*) FILTER (event_kind = 'Incident') AS incidents,
           count(*) FILTER (event_kind = 'Observation') AS observations
    FROM latest
    WHERE deleted_date IS NULL
      AND business_unit <> 'Central Support'
      AND NOT contains(coalesce(event_type, ''), 'Material Release')
      AND local_day IS NOT NULL
    GROUP BY ALL
)
SELECT b.unit, b.day, CAST(isodow(b.day) - 1 AS INTEGER) AS weekday, b.incidents, b.observations,
       CASE
           WHEN a.unit IS NULL THEN 'inserted'
           WHEN a.incidents <> b.incidents OR a.observations <> b.observations THEN 'updated'
           ELSE 'unchanged'
       END AS refresh_status
FROM panels b
LEFT JOIN panels a ON a.stage = 'first' AND a.unit = b.unit AND a.day = b.day
WHERE b.stage = 'final'
