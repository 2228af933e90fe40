-- uses: daily_counts
WITH spans AS (
    SELECT DISTINCT unit, min(day) OVER () AS first_day, max(day) OVER () AS last_day
    FROM daily_counts
),
calendar AS (
    SELECT unit, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
    FROM spans
)
SELECT unit, day, CAST(isodow(day) - 1 AS INTEGER) AS weekday,
       coalesce(c.incidents, 0) AS incidents,
       coalesce(c.observations, 0) AS observations,
       c.incidents IS NULL AS gap
FROM calendar
LEFT JOIN daily_counts c USING (unit, day)
