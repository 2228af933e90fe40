WITH placed AS (SELECT * FROM safety_events WHERE business_unit IS NOT NULL),
kinds AS (SELECT DISTINCT event_kind AS level FROM placed WHERE event_kind IS NOT NULL),
classes AS (
    SELECT DISTINCT event_classification AS level FROM placed
    WHERE event_classification IS NOT NULL
)
SELECT event_id, revision,
       coalesce((
           SELECT string_agg(if(level = event_kind, '1', '0'), '' ORDER BY level) FROM kinds
       ), '') AS kind_flags,
       coalesce((
           SELECT string_agg(if(level = event_classification, '1', '0'), '' ORDER BY level)
           FROM classes
       ), '') AS classification_flags
FROM placed
