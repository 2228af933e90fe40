-- uses: dated_events
SELECT event_id, revision, local_day, occurred_day,
       CAST(isodow(local_day) - 1 AS INTEGER) AS weekday,
       (event_occurred_lday IS NOT NULL AND local_day IS NULL)
           OR (event_occurred_date IS NOT NULL AND occurred_day IS NULL) AS unreadable
FROM dated_events
