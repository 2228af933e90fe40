-- uses: dated_events
SELECT business_unit AS unit, local_day AS day, coalesce(b.bucket_name, 'other') AS bucket_name,
       count(*) FILTER (event_kind = 'Observation') AS observations,
       count(*) FILTER (event_kind = 'Incident') AS incidents
FROM dated_events
LEFT JOIN type_buckets b USING (event_type)
WHERE business_unit <> 'Central Support'
  AND event_kind IN ('Observation', 'Incident')
  AND local_day IS NOT NULL
GROUP BY ALL
