-- uses: dated_events
WITH cells AS (
    SELECT business_unit AS unit, occurred_day AS day,
           unnest(['event_kind', 'event_classification']) AS category_column,
           unnest([event_kind, event_classification]) AS category_value
    FROM dated_events
    WHERE business_unit IS NOT NULL
),
categories AS (
    SELECT DISTINCT category_column, category_value FROM cells WHERE category_value IS NOT NULL
),
counts AS (
    SELECT unit, day, category_column, category_value, count(*) AS events
    FROM cells
    WHERE unit <> 'Central Support' AND day IS NOT NULL
    GROUP BY ALL
),
spans AS (
    SELECT DISTINCT unit, min(day) OVER () AS first_day, max(day) OVER () AS last_day FROM counts
),
calendar AS (
    SELECT unit, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
    FROM spans
),
grid AS (
    SELECT unit, day, unnest((SELECT list(categories) FROM categories), recursive := true)
    FROM calendar
)
SELECT unit, day, category_column, category_value, coalesce(events, 0) AS events
FROM grid
LEFT JOIN counts USING (unit, day, category_column, category_value)
