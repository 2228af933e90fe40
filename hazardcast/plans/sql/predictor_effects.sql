-- uses: parse_trial_log
WITH trials AS (
    SELECT *, string_split(predictors, ',') AS names FROM parse_trial_log WHERE r2 IS NOT NULL
),
used AS (SELECT DISTINCT unit, model_type, unnest(names) AS predictor FROM trials)
SELECT unit, model_type, predictor,
       count(*) FILTER (list_contains(names, predictor)) AS trials_with,
       count(*) FILTER (NOT list_contains(names, predictor)) AS trials_without,
       avg(r2) FILTER (list_contains(names, predictor)) AS r2_with,
       avg(r2) FILTER (NOT list_contains(names, predictor)) AS r2_without,
       r2_with - r2_without AS gain
FROM used
JOIN trials USING (unit, model_type)
GROUP BY unit, model_type, predictor
