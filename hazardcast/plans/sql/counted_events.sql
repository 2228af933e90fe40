-- The rows that the forecast's panel counts.
-- uses: dated_events
SELECT *, business_unit AS unit, local_day AS day
FROM dated_events
WHERE business_unit <> 'Central Support'
  AND NOT contains(coalesce(event_type, ''), 'Material Release')
  AND local_day IS NOT NULL
