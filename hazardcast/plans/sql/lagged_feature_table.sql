-- uses: complete_report_counts
WITH counts AS (SELECT * FROM complete_report_counts WHERE unit <> 'Central Support'),
spans AS (
    SELECT DISTINCT unit, min(day) OVER () AS first_day, max(day) OVER () AS last_day FROM counts
),
calendar AS (
    SELECT unit, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
    FROM spans
),
dense AS (
    SELECT unit, day, coalesce(incidents, 0) AS incidents, coalesce(observations, 0) AS observations
    FROM calendar
    LEFT JOIN counts USING (unit, day)
)
SELECT unit, day, incidents, observations,
       if(count(*) OVER l7 = 7, sum(incidents) OVER l7, NULL)::BIGINT AS incidents_lag7,
       if(count(*) OVER l15 = 15, sum(incidents) OVER l15, NULL)::BIGINT AS incidents_lag15,
       if(count(*) OVER l7 = 7, sum(observations) OVER l7, NULL)::BIGINT AS observations_lag7,
       if(count(*) OVER l15 = 15, sum(observations) OVER l15, NULL)::BIGINT AS observations_lag15
FROM dense
WINDOW l7 AS (PARTITION BY unit ORDER BY day ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING),
       l15 AS (PARTITION BY unit ORDER BY day ROWS BETWEEN 21 PRECEDING AND 7 PRECEDING)
QUALIFY day >= DATE '2017-12-01'
