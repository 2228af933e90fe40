-- uses: active_day_counts
SELECT unit, day, horizon, weekday,
       if(count(*) OVER p3 = 3, sum(incidents) OVER p3, NULL)::BIGINT AS incidents_prev3,
       if(count(*) OVER p7 = 7, sum(incidents) OVER p7, NULL)::BIGINT AS incidents_prev7,
       if(count(*) OVER p15 = 15, sum(incidents) OVER p15, NULL)::BIGINT AS incidents_prev15,
       if(count(*) OVER p30 = 30, sum(incidents) OVER p30, NULL)::BIGINT AS incidents_prev30,
       if(count(*) OVER p3 = 3, sum(observations) OVER p3, NULL)::BIGINT AS observations_prev3,
       if(count(*) OVER p7 = 7, sum(observations) OVER p7, NULL)::BIGINT AS observations_prev7,
       if(count(*) OVER p15 = 15, sum(observations) OVER p15, NULL)::BIGINT AS observations_prev15,
       if(count(*) OVER p30 = 30, sum(observations) OVER p30, NULL)::BIGINT AS observations_prev30,
       if(count(*) OVER ahead = horizon, sum(incidents) OVER ahead, NULL)::BIGINT AS label
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS horizon FROM active_day_counts)
WINDOW days AS (PARTITION BY unit, horizon ORDER BY day),
       p3 AS (days ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       p7 AS (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       p15 AS (days ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING),
       p30 AS (days ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING),
       ahead AS (days ROWS BETWEEN 1 FOLLOWING AND horizon FOLLOWING)
QUALIFY day >= DATE '2018-01-01'
