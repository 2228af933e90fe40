-- uses: parse_trial_log
SELECT * EXCLUDE (predictor_count), count(*) OVER (PARTITION BY unit) AS tied
FROM (SELECT * FROM parse_trial_log QUALIFY r2 = max(r2) OVER (PARTITION BY unit))
