-- uses: parse_trial_log, predictor_subsets
WITH horizons AS (
    SELECT unit, model_type, unnest([1, 2, 3, 4, 5, 6, 7]) AS horizon
    FROM (SELECT DISTINCT unit, model_type FROM parse_trial_log)
),
pending AS (
    SELECT *, CAST(unnest(range(1, 512)) AS INTEGER) AS subset_no FROM horizons
    EXCEPT
    SELECT unit, model_type, horizon, subset_no
    FROM parse_trial_log
    JOIN predictor_subsets
      ON list_sort(names) = list_sort(list_distinct(string_split(predictors, ',')))
)
SELECT unit, model_type, horizon, subset_no, array_to_string(names, ',') AS predictors
FROM pending
JOIN predictor_subsets USING (subset_no)
