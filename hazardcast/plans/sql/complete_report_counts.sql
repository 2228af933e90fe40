-- Daily counts, by server day, of the reports that have all required fields.
-- uses: dated_events
SELECT business_unit AS unit, occurred_day AS day,
       count(*) FILTER (event_kind = 'Incident') AS incidents,
       count(*) FILTER (event_kind = 'Observation') AS observations
FROM dated_events
WHERE business_unit IS NOT NULL AND company_involved IS NOT NULL
  AND job_type_observed IS NOT NULL AND immediate_actions_taken IS NOT NULL
  AND occurred_day IS NOT NULL
GROUP BY ALL
