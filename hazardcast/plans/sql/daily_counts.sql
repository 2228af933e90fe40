-- uses: counted_events
SELECT unit, day, CAST(isodow(day) - 1 AS INTEGER) AS weekday,
       count(*) FILTER (event_kind = 'Incident') AS incidents,
       count(*) FILTER (event_kind = 'Observation') AS observations
FROM counted_events
GROUP BY ALL
