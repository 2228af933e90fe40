-- uses: dated_events
SELECT business_unit AS unit,
       CASE
           WHEN business_unit IS NULL THEN 'no_unit'
           WHEN business_unit = 'Central Support' THEN 'excluded_unit'
           WHEN contains(event_type, 'Material Release') THEN 'material_release'
           WHEN local_day IS NULL THEN 'no_day'
           ELSE 'kept'
       END AS outcome,
       count(*) AS events,
       count(*) FILTER (event_kind = 'Incident') AS incidents
FROM dated_events
GROUP BY ALL
