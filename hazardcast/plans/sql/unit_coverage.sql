-- uses: daily_counts
SELECT unit, min(day) AS first_day, max(day) AS last_day, count(*) AS active_days,
       max(day) - min(day) + 1 - count(*) AS missing_days,
       CAST(coalesce(max(step) - 1, 0) AS INTEGER) AS longest_gap,
       CAST(sum(incidents) AS BIGINT) AS incidents,
       CAST(sum(observations) AS BIGINT) AS observations,
       CAST(max(span) AS INTEGER) AS longest_label_span
FROM (
    SELECT *, day - lag(day) OVER w AS step, day - lag(day, 14) OVER w AS span
    FROM daily_counts
    WINDOW w AS (PARTITION BY unit ORDER BY day)
)
GROUP BY unit
