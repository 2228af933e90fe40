WITH cells AS (
    SELECT unnest(['business_unit', 'event_kind', 'event_classification']) AS category_column,
           unnest([business_unit, event_kind, event_classification]) AS category_value,
           arrival
    FROM (
        SELECT *, row_number() OVER (ORDER BY received_at, event_id, revision) AS arrival
        FROM safety_events
    )
)
SELECT category_column, category_value, count(*) AS events,
       CAST(row_number() OVER (PARTITION BY category_column ORDER BY min(arrival)) AS INTEGER)
           AS appearance
FROM cells
WHERE category_value IS NOT NULL
GROUP BY category_column, category_value
