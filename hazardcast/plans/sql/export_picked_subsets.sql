-- uses: parse_trial_log
SELECT line_id, unit,
       array_to_string([
           'Predictor' || k || ' ' || coalesce(string_split(predictors, ',')[k], 'NaN')
           FOR k IN range(1, 10)
       ], chr(10)) AS cols
FROM parse_trial_log
WHERE r2 = 0.48::DOUBLE
