-- uses: current_events, mapped_legacy_reports
WITH reports AS (
    SELECT origin, unit, day, event_kind, event_classification, asset_id
    FROM mapped_legacy_reports
    QUALIFY row_number() OVER (PARTITION BY source_id) = 1
    UNION ALL
    SELECT 'current', business_unit, local_day, event_kind, event_classification, asset_id
    FROM current_events
)
SELECT coalesce(r.unit, a.business_unit) AS unit, day,
       count(*) FILTER (event_kind = 'Incident') AS incidents,
       count(*) FILTER (event_kind = 'Observation') AS observations,
       count(*) FILTER (event_kind = 'Incident' AND event_classification = 'Recordable')
           AS recordables,
       count(*) FILTER (origin = 'legacy') AS legacy_events
FROM reports r
LEFT JOIN assets a USING (asset_id)
WHERE coalesce(r.unit, a.business_unit) IS NOT NULL AND day IS NOT NULL
GROUP BY ALL
