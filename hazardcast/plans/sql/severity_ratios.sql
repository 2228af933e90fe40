-- uses: counted_events
WITH tiers AS (
    SELECT unit, day,
           count(*) FILTER (event_kind = 'Observation') AS observations,
           count(*) FILTER (event_kind = 'Incident' AND event_classification = 'Recordable')
               AS recordables,
           count(*) FILTER (event_kind = 'Incident') - recordables AS minor
    FROM counted_events
    GROUP BY unit, day
),
recent AS (
    SELECT unit, day, observations, minor, recordables,
           if(count(*) OVER w = 45, sum(observations) OVER w, NULL)::BIGINT AS observations_prev45,
           if(count(*) OVER w = 45, sum(minor) OVER w, NULL)::BIGINT AS minor_prev45,
           if(count(*) OVER w = 45, sum(recordables) OVER w, NULL)::BIGINT AS recordables_prev45
    FROM tiers
    WINDOW w AS (PARTITION BY unit ORDER BY day ROWS BETWEEN 45 PRECEDING AND 1 PRECEDING)
)
SELECT *,
       observations_prev45 / nullif(recordables_prev45, 0) AS observations_per_recordable,
       minor_prev45 / nullif(recordables_prev45, 0) AS minor_per_recordable
FROM recent
