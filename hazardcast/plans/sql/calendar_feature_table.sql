-- uses: dense_daily_counts
SELECT unit, day, weekday, incidents, observations,
       if(count(*) OVER p3 = 3, sum(incidents) OVER p3, NULL)::BIGINT AS incidents_prev3,
       if(count(*) OVER p7 = 7, sum(incidents) OVER p7, NULL)::BIGINT AS incidents_prev7,
       if(count(*) OVER p14 = 14, sum(incidents) OVER p14, NULL)::BIGINT AS incidents_prev14,
       if(count(*) OVER p30 = 30, sum(incidents) OVER p30, NULL)::BIGINT AS incidents_prev30,
       if(count(*) OVER p45 = 45, sum(incidents) OVER p45, NULL)::BIGINT AS incidents_prev45,
       if(count(*) OVER p3 = 3, sum(observations) OVER p3, NULL)::BIGINT AS observations_prev3,
       if(count(*) OVER p7 = 7, sum(observations) OVER p7, NULL)::BIGINT AS observations_prev7,
       if(count(*) OVER p14 = 14, sum(observations) OVER p14, NULL)::BIGINT AS observations_prev14,
       if(count(*) OVER p30 = 30, sum(observations) OVER p30, NULL)::BIGINT AS observations_prev30,
       if(count(*) OVER p45 = 45, sum(observations) OVER p45, NULL)::BIGINT AS observations_prev45,
       if(count(*) OVER n14 = 14, sum(incidents) OVER n14, NULL)::BIGINT AS incidents_next14
FROM dense_daily_counts
WINDOW p3 AS (PARTITION BY unit ORDER BY day ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       p7 AS (PARTITION BY unit ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       p14 AS (PARTITION BY unit ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
       p30 AS (PARTITION BY unit ORDER BY day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING),
       p45 AS (PARTITION BY unit ORDER BY day ROWS BETWEEN 45 PRECEDING AND 1 PRECEDING),
       n14 AS (PARTITION BY unit ORDER BY day ROWS BETWEEN 1 FOLLOWING AND 14 FOLLOWING)
QUALIFY day >= DATE '2018-01-01'
