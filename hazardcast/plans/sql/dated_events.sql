-- The event log with the day of each of its two date texts.
WITH texts AS (
    SELECT event_occurred_lday AS text FROM safety_events
    UNION
    SELECT event_occurred_date FROM safety_events
),
tokens AS (SELECT text, split_part(text, ' ', 1) AS token FROM texts),
days AS (
    SELECT text, CAST(CASE
        WHEN contains(token, '0000') THEN NULL
        WHEN regexp_full_match(token, '\d{4}-\d{2}-\d{2}') THEN try_strptime(token, '%Y-%m-%d')
        WHEN regexp_full_match(token, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(token, '%m/%d/%Y')
    END AS DATE) AS day
    FROM tokens
)
SELECT e.*, l.day AS local_day, o.day AS occurred_day
FROM safety_events e
LEFT JOIN days l ON l.text = e.event_occurred_lday
LEFT JOIN days o ON o.text = e.event_occurred_date
