SELECT line_id, f[3] AS unit, f[4] AS model_type, TRY_CAST(f[6] AS INTEGER) AS horizon,
       TRY_CAST(nullif(f[5], 'nan') AS DOUBLE) + 0.0 AS r2,
       array_to_string(f[7:], ',') AS predictors,
       CAST(len(f) - 6 AS INTEGER) AS predictor_count
FROM (SELECT line_id, string_split(line_text, ',') AS f FROM trial_log)
WHERE len(f) BETWEEN 7 AND 15
  AND NOT list_contains(f[3:], '')
  AND regexp_full_match(f[5], 'nan|-?[0-9]+(\.[0-9]+)?')
  AND f[6] IN ('1', '2', '3', '4', '5', '6', '7')
