-- Each report's highest revision, unless it is soft-deleted.
-- uses: dated_events
SELECT * FROM (
    SELECT * FROM dated_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY revision DESC) = 1
)
WHERE deleted_date IS NULL
