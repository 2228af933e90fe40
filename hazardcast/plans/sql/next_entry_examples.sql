-- uses: current_events
WITH entries AS (
    SELECT event_id, business_unit AS unit, local_day AS day, received_at,
           CASE
               WHEN event_kind = 'Observation' THEN 'observation'
               WHEN event_classification = 'Recordable' THEN 'recordable'
               ELSE 'minor'
           END AS tier
    FROM current_events
    WHERE business_unit IS NOT NULL AND local_day IS NOT NULL
      AND event_kind IN ('Observation', 'Incident')
)
SELECT event_id, unit, day, row_number() OVER w AS entry_no, tier,
       count(*) FILTER (tier = 'observation') OVER recent AS observations_last100,
       count(*) FILTER (tier = 'minor') OVER recent AS minor_last100,
       count(*) FILTER (tier = 'recordable') OVER recent AS recordables_last100,
       lead(tier) OVER w AS next_tier
FROM entries
WINDOW w AS (PARTITION BY unit ORDER BY day, received_at, event_id),
       recent AS (w ROWS BETWEEN 99 PRECEDING AND CURRENT ROW)
