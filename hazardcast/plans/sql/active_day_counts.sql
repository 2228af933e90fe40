-- uses: dated_events
SELECT business_unit AS unit, occurred_day AS day,
       CAST(isodow(occurred_day) - 1 AS INTEGER) AS weekday,
       count(*) FILTER (event_kind = 'Incident') AS incidents,
       count(*) FILTER (event_kind = 'Observation') AS observations
FROM dated_events
WHERE business_unit <> 'Central Support' AND occurred_day IS NOT NULL
GROUP BY ALL
HAVING observations > 0
